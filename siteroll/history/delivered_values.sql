-- One row per site, company or partner and column, with its text.
SELECT 'estabelecimentos' AS table_name, record_id, NULL::VARCHAR AS partner_id,
       NULL::VARCHAR AS partner_name, column_name, content
FROM (SELECT cnpj AS record_id, COLUMNS(*)::VARCHAR FROM estabelecimentos)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
UNION ALL
SELECT 'empresas', record_id, NULL, NULL, column_name, content
FROM (SELECT cnpj_basico AS record_id, COLUMNS(*)::VARCHAR FROM empresas)
UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
UNION ALL
SELECT 'socios', record_id, partner_id, partner_name, column_name,
       string_agg(DISTINCT content, '|' ORDER BY content)
FROM (
    SELECT cnpj_basico AS record_id, cnpj_cpf_socio AS partner_id,
           upper(trim(nome_socio, ' ')) AS partner_name, COLUMNS(*)::VARCHAR
    FROM socios
)
UNPIVOT INCLUDE NULLS (
    content FOR column_name IN (COLUMNS(* EXCLUDE (record_id, partner_id, partner_name)))
)
GROUP BY record_id, partner_id, partner_name, column_name
