WITH compared AS (
    SELECT nome_plano, cnpj, cnae_fiscal,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(cnae_fiscal_secundaria, ','), lambda c: trim(c, ' ')),
               lambda c: c <> '' AND list_contains(p.cnaes, c)))) AS codes
    FROM ${site_facts} e
    JOIN municipios m ON m.id = e.cod_municipio
    JOIN planos p ON p.uf = e.uf
    WHERE active AND list_contains(p.cidades, m.descricao)
      AND list_contains(p.cnaes, e.cnae_fiscal) IS NOT TRUE
)
SELECT nome_plano, cnpj, cnae_fiscal, array_to_string(codes, ',') AS matched_cnaes,
       len(codes)::INTEGER AS matches
FROM compared
WHERE len(codes) > 0
