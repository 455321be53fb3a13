SELECT nome_plano, cnpj, DATE '2024-10-01' AS run_month FROM ${plan_sites} WHERE active
UNION
SELECT nome_plano, cnpj, mes_referencia
FROM situacoes_anteriores ANTI JOIN planos USING (nome_plano)
WHERE mes_referencia = DATE '2024-09-01' AND situacao = 'Ativa' AND cnpj IS NOT NULL
