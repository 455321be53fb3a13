WITH nationwide AS (
    SELECT cnpj_basico, sum(headcount)::BIGINT AS company_employees
    FROM estabelecimentos LEFT JOIN ${first_headcounts} USING (cnpj)
    GROUP BY ALL
)
SELECT nome_plano, cnpj_basico, count(*) AS plan_sites, count(headcount) AS reporting_sites,
       sum(headcount)::BIGINT AS plan_employees, company_employees
FROM ${plan_sites} LEFT JOIN ${first_headcounts} USING (cnpj) JOIN nationwide USING (cnpj_basico)
GROUP BY ALL
