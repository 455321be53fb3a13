WITH banded AS (
    SELECT nome_plano, cod_municipio, empregados_porte_BI, cnpj_basico, headcount,
           coalesce(faixa_capital_social, 'Não informado') AS faixa_capital_social
    FROM ${plan_sites}
    JOIN ${employee_band} USING (cnpj)
    LEFT JOIN ${capital_band} USING (cnpj_basico)
    LEFT JOIN ${first_headcounts} USING (cnpj)
    WHERE active
)
SELECT nome_plano,
       grouping(cod_municipio, empregados_porte_BI, faixa_capital_social)::INTEGER AS level,
       cod_municipio, empregados_porte_BI, faixa_capital_social, count(*) AS sites,
       count(DISTINCT cnpj_basico) AS companies, coalesce(sum(headcount), 0)::BIGINT AS employees
FROM banded
GROUP BY nome_plano, CUBE (cod_municipio, empregados_porte_BI, faixa_capital_social)
