WITH listed AS (
    SELECT DISTINCT cnpj, trim(entry, ' ') AS code
    FROM estabelecimentos,
         unnest(list_append(string_split(cnae_fiscal_secundaria, ','), cnae_fiscal)) AS t(entry)
    WHERE code <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS sites FROM listed
)
SELECT a.code AS cnae_a, b.code AS cnae_b, a.sites AS sites_a, b.sites AS sites_b,
       count(*) AS sites_both, count(*) / a.sites AS confidence,
       confidence * (SELECT count(DISTINCT cnpj) FROM listed) / b.sites AS lift
FROM counted a JOIN counted b ON a.cnpj = b.cnpj AND a.code <> b.code
GROUP BY a.code, b.code, a.sites, b.sites
HAVING count(*) >= 3
