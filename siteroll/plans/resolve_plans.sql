SELECT DISTINCT nome_plano, m.id AS cod_municipio, cnae_fiscal, uf
FROM planos p
JOIN municipios m ON list_contains(p.cidades, m.descricao), unnest(p.cnaes) AS listed(cnae_fiscal)
WHERE cnae_fiscal IS NOT NULL
