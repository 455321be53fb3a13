WITH periods(regime, joined, ended) AS (
    SELECT 'simples', data_opcao, data_exclusao FROM simples
    UNION ALL
    SELECT 'mei', data_opcao_mei, data_exclusao_mei FROM simples
), kept AS (
    SELECT regime, date_trunc('month', joined) AS first_month,
           CASE WHEN ended <= DATE '2024-10-12' THEN date_trunc('month', ended) END AS last_month
    FROM periods
    WHERE joined <= DATE '2024-10-12' AND (ended IS NULL OR ended >= joined)
), months AS (
    SELECT regime,
           unnest(generate_series(min(first_month), DATE '2024-10-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM kept
    GROUP BY regime
)
SELECT regime, month_start, count(*) FILTER (first_month = month_start) AS entries,
       count(*) FILTER (last_month = month_start) AS exits,
       count(*) FILTER (first_month <= month_start AND coalesce(last_month > month_start, true))
           AS enrolled
FROM months JOIN kept USING (regime)
GROUP BY ALL
