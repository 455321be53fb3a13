WITH marked AS (
    SELECT *, cnpj NOT IN (SELECT cnpj FROM ${plan_sites}) AS uncovered
    FROM ${site_facts} LEFT JOIN ${first_headcounts} USING (cnpj)
    WHERE active
)
SELECT uf, cod_municipio, division, count(*) AS active_sites,
       count(*) FILTER (uncovered) AS uncovered_sites,
       coalesce(sum(headcount) FILTER (uncovered), 0)::BIGINT AS uncovered_employees
FROM marked
GROUP BY ALL
HAVING uncovered_sites > 0
