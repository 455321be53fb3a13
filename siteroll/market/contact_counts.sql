-- The true counts behind the estimates of frequent contacts.
WITH contacts AS (
    SELECT 'email' AS kind, lower(trim(email, ' ')) AS contact FROM estabelecimentos
    UNION ALL
    SELECT 'phone', regexp_replace(telefone_1, '[^0-9]', '', 'g') FROM estabelecimentos
)
SELECT kind, contact, count(*) AS sites, sum(sites) OVER (PARTITION BY kind) AS sites_with_kind
FROM contacts
WHERE contact <> ''
GROUP BY kind, contact
