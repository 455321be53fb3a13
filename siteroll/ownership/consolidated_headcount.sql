WITH members AS (
    FROM ${ownership_chains} UNION SELECT owner, owner FROM ${ownership_links}
)
SELECT owner AS cnpj_basico, count(*) - 1 AS subsidiaries,
       coalesce(sum(active_sites), 0)::BIGINT AS active_sites,
       coalesce(sum(employees) FILTER (owned = owner), 0)::BIGINT AS own_employees,
       coalesce(sum(employees), 0)::BIGINT AS employees
FROM members LEFT JOIN ${company_workforce} w ON w.cnpj_basico = owned
GROUP BY owner
