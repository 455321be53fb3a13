-- The count of each site's first employer record.
SELECT cnpj, qtd_vinculos_ativos AS headcount
FROM rais
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY source_pos) = 1
