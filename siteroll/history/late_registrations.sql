WITH listed AS (
    SELECT nome_plano, cnpj FROM situacoes_anteriores
    UNION
    SELECT nome_plano, lpad(cnpj, 14, '0') FROM situacoes_anteriores WHERE length(cnpj) < 14
)
SELECT nome_plano, cnpj, opened,
       (date_trunc('month', opened) + to_months(if(day(opened) <= 15, 1, 2)))::DATE AS due_month,
       date_diff('month', due_month, DATE '2024-10-01')::INTEGER AS months_late
FROM ${plan_sites} ANTI JOIN listed USING (nome_plano, cnpj)
WHERE opened < DATE '2024-08-15'
  AND nome_plano IN (
      SELECT nome_plano FROM situacoes_anteriores WHERE mes_referencia = DATE '2024-09-01'
  )
