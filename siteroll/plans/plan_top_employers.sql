WITH employers AS (
    SELECT nome_plano, cnpj_basico, count(*) AS sites, sum(headcount)::BIGINT AS employees
    FROM ${plan_sites} JOIN ${first_headcounts} USING (cnpj)
    WHERE active AND headcount > 0
    GROUP BY ALL
)
SELECT nome_plano,
       (row_number() OVER (PARTITION BY nome_plano ORDER BY employees DESC, cnpj_basico))::INTEGER
           AS position,
       cnpj_basico, razao_social, sites, employees,
       employees / sum(employees) OVER (PARTITION BY nome_plano) AS share
FROM employers LEFT JOIN empresas USING (cnpj_basico)
QUALIFY position <= 10
