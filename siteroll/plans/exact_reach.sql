-- The true counts behind the estimates of reach.
WITH scoped AS (
    SELECT unnest(['plan', 'state', 'all']) AS scope, unnest([nome_plano, uf, 'all']) AS name,
           cnpj, cnpj_basico
    FROM ${plan_sites}
)
SELECT scope, name, count(DISTINCT cnpj) AS sites, count(DISTINCT cnpj_basico) AS companies
FROM scoped
GROUP BY ALL
