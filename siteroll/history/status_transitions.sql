SELECT nome_plano, later.mes_referencia, earlier.situacao AS from_status,
       later.situacao AS to_status, count(*) AS sites,
       sites / sum(sites) OVER (PARTITION BY nome_plano, later.mes_referencia, from_status) AS rate
FROM ${monthly_statuses} later JOIN ${monthly_statuses} earlier USING (nome_plano, cnpj)
WHERE earlier.mes_referencia = later.mes_referencia - INTERVAL 1 MONTH
GROUP BY nome_plano, later.mes_referencia, from_status, to_status
