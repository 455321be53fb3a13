WITH observed AS (
    SELECT division, active, if(active, DATE '2024-10-12', data_situacao) AS last_day,
           ((last_day - opened) // 365)::INTEGER AS age_years
    FROM ${site_facts}
    WHERE division IS NOT NULL AND last_day BETWEEN opened AND DATE '2024-10-12'
), counted AS (
    SELECT division, age_years,
           (sum(count(*)) OVER (PARTITION BY division ORDER BY age_years DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT active) AS closures, count(*) FILTER (active) AS censored
    FROM observed
    GROUP BY division, age_years
)
SELECT *,
       product(1 - closures / at_risk) OVER (PARTITION BY division ORDER BY age_years) AS survival
FROM counted
