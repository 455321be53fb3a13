WITH members AS (
    FROM ${plan_sites} WHERE active
), phones AS (
    SELECT nome_plano, cnpj, cnpj_basico,
           regexp_replace(unnest([ddd_1, ddd_2]), '[^0-9]', '', 'g') AS area,
           regexp_replace(unnest([telefone_1, telefone_2]), '[^0-9]', '', 'g') AS number
    FROM members
), contacts AS (
    SELECT nome_plano, cnpj, cnpj_basico, 'email' AS kind, lower(trim(email, ' ')) AS contact
    FROM members
    WHERE contact LIKE '_%@%_' AND contact NOT LIKE '%@%@%' AND contact NOT LIKE '% %'
    UNION
    SELECT nome_plano, cnpj, cnpj_basico, 'phone', area || number
    FROM phones
    WHERE length(area) = 2 AND length(number) IN (8, 9) AND trim(number, '0') <> ''
)
SELECT nome_plano, kind, contact, count(*) AS sites, count(DISTINCT cnpj_basico) AS companies,
       min(cnpj) AS first_cnpj
FROM contacts
GROUP BY ALL
