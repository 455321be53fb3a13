WITH stakes AS (
    SELECT cnpj_cpf_socio, nome_socio, cnpj_basico, min(data_entrada) AS entered
    FROM ${personal_stakes}
    GROUP BY ALL
)
SELECT cnpj_cpf_socio, nome_socio, count(*) AS companies, min(entered) AS first_entry,
       coalesce(sum(active_sites), 0)::BIGINT AS active_sites,
       coalesce(sum(employees), 0)::BIGINT AS employees
FROM stakes LEFT JOIN ${company_workforce} USING (cnpj_basico)
GROUP BY ALL
HAVING count(*) > 1
