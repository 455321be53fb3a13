WITH lives AS (
    SELECT nome_plano, date_trunc('month', opened) AS first_month,
           CASE WHEN NOT active AND data_situacao BETWEEN opened AND DATE '2024-10-12'
                THEN date_trunc('month', data_situacao) END AS last_month
    FROM ${plan_sites}
    WHERE opened <= DATE '2024-10-12'
), months AS (
    SELECT nome_plano,
           unnest(generate_series(min(first_month), DATE '2024-10-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lives
    GROUP BY nome_plano
)
SELECT nome_plano, month_start, count(*) FILTER (first_month = month_start) AS openings,
       count(*) FILTER (last_month = month_start) AS closures,
       count(*) FILTER (first_month <= month_start AND coalesce(last_month > month_start, true))
           AS open_sites
FROM months JOIN lives USING (nome_plano)
GROUP BY ALL
