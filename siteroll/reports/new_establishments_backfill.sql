SELECT run::DATE AS run_month, nome_plano, cnpj, strftime(run, '%B-%Y') AS month_label,
       strftime(opened, '%d-%m-%Y') AS data_inicio_ativ
FROM ${plan_sites}
JOIN generate_series(DATE '2023-11-01', DATE '2024-10-01', INTERVAL 1 MONTH) AS runs(run)
  ON opened BETWEEN (run - INTERVAL 2 MONTH)::DATE + 14 AND (run - INTERVAL 1 MONTH)::DATE + 14
