-- One row per plan and site in it.
SELECT p.nome_plano, e.*
FROM ${site_facts} e
JOIN municipios m ON m.id = e.cod_municipio
JOIN planos p ON p.uf = e.uf
WHERE list_contains(p.cidades, m.descricao) AND list_contains(p.cnaes, e.cnae_fiscal)
