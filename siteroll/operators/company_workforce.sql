-- The active sites and their employees, for each company that has any.
SELECT cnpj_basico, count(*) AS active_sites, coalesce(sum(headcount), 0)::BIGINT AS employees
FROM ${site_facts} LEFT JOIN ${first_headcounts} USING (cnpj)
WHERE active
GROUP BY ALL
