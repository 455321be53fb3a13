WITH members AS (
    SELECT nome_plano, cnpj, active, count(*) OVER (PARTITION BY nome_plano) AS sites
    FROM ${plan_sites}
)
SELECT a.nome_plano AS plan_a, b.nome_plano AS plan_b, a.sites AS sites_a, b.sites AS sites_b,
       count(*) AS shared_sites, count(*) FILTER (a.active) AS shared_active,
       count(*) / (a.sites + b.sites - count(*)) AS jaccard
FROM members a JOIN members b ON a.cnpj = b.cnpj AND a.nome_plano < b.nome_plano
GROUP BY plan_a, plan_b, sites_a, sites_b
