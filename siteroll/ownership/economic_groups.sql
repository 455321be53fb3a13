WITH RECURSIVE ties(a, b) AS (
    SELECT cnpj_basico, min(cnpj_basico) OVER (PARTITION BY cnpj_cpf_socio, nome_socio)
    FROM ${personal_stakes}
    UNION FROM ${ownership_links}
    UNION SELECT cnpj_basico, cnpj_basico FROM socios
), both_ways AS (
    FROM ties UNION SELECT b, a FROM ties
), reached(company, origin) AS (
    SELECT a, a FROM both_ways
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON a = company WHERE origin < b
)
SELECT company AS cnpj_basico, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY company
