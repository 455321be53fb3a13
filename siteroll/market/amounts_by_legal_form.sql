-- The sorted amounts behind the estimated capital quantiles.
SELECT grouping(natureza_juridica) = 1 AS overall, natureza_juridica,
       list(b.capital_social ORDER BY b.capital_social) AS amounts
FROM empresas JOIN ${capital_band} b USING (cnpj_basico)
WHERE b.capital_social IS NOT NULL
GROUP BY ROLLUP (natureza_juridica)
