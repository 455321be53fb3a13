WITH sized AS (
    SELECT *, count(cod_municipio) OVER (PARTITION BY cnpj_basico, cod_municipio) AS in_city
    FROM ${site_facts}
), reached AS (
    SELECT cnpj_basico, count(DISTINCT nome_plano) AS plans FROM ${plan_sites} GROUP BY ALL
)
SELECT cnpj_basico, count(*) AS sites, count(*) FILTER (active) AS active_sites,
       count(DISTINCT cod_municipio) AS cities, count(DISTINCT uf) AS states,
       first(cod_municipio ORDER BY in_city DESC, cod_municipio) AS main_city,
       min(cnpj) FILTER (lower(matriz_filial) = 'matriz') AS head_office,
       coalesce(any_value(plans), 0) AS plans
FROM sized LEFT JOIN reached USING (cnpj_basico)
GROUP BY cnpj_basico
HAVING count(*) > 1
