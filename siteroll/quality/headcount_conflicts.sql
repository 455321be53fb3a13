WITH filings AS (
    SELECT if(length(cnpj) < 14, lpad(cnpj, 14, '0'), cnpj) AS cnpj, length(cnpj) < 14 AS padded,
           qtd_vinculos_ativos AS filed
    FROM rais
)
SELECT cnpj, count(*) AS records, count(*) FILTER (padded) AS padded_records, headcount AS reported,
       min(filed) AS lowest, max(filed) AS highest, sum(filed)::BIGINT AS total
FROM estabelecimentos JOIN filings USING (cnpj) LEFT JOIN ${first_headcounts} USING (cnpj)
GROUP BY ALL
HAVING records > 1 OR padded_records > 0
