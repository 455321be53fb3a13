WITH counted AS (
    SELECT nome_plano, year(data_situacao)::INTEGER AS status_year, reason_code,
           descricao AS reason, count(*) AS sites
    FROM ${plan_sites} LEFT JOIN motivos m ON m.motivo_situacao = reason_code
    WHERE NOT active
    GROUP BY ALL
)
SELECT *, sites / sum(sites) OVER plan_year AS share,
       (rank() OVER (plan_year ORDER BY sites DESC))::INTEGER AS position
FROM counted
WINDOW plan_year AS (PARTITION BY nome_plano, status_year)
