WITH members AS ${plan_sites}, companies AS (SELECT DISTINCT nome_plano, cnpj_basico FROM members)
SELECT *, count(*) AS row_count
FROM (
    SELECT nome_plano, 'estabelecimentos' AS table_name, cnpj AS record_id FROM members
    UNION ALL
    SELECT nome_plano, 'empresas', cnpj_basico FROM companies JOIN empresas USING (cnpj_basico)
    UNION ALL
    SELECT nome_plano, 'simples', cnpj_basico FROM companies JOIN simples USING (cnpj_basico)
    UNION ALL
    SELECT nome_plano, 'socios', cnpj_basico FROM companies JOIN socios USING (cnpj_basico)
    UNION ALL
    SELECT nome_plano, 'rais', cnpj FROM members JOIN rais USING (cnpj)
)
GROUP BY nome_plano, table_name, record_id
