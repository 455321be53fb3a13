SELECT empregados_porte_BI,
       CASE WHEN headcount >= 50 THEN '50+' WHEN headcount >= 10 THEN '10-49'
            WHEN headcount >= 1 THEN '1-9' WHEN headcount = 0 THEN '0'
            WHEN headcount < 0 THEN 'negative' ELSE 'missing' END AS observed_band,
       count(*) AS sites, sites / sum(sites) OVER (PARTITION BY empregados_porte_BI) AS share,
       sum(headcount)::BIGINT AS employees, median(headcount) AS median_employees
FROM ${employee_band} LEFT JOIN ${first_headcounts} USING (cnpj)
GROUP BY empregados_porte_BI, observed_band
