SELECT r.*
FROM ${roster} r JOIN situacoes_anteriores s USING (nome_plano, cnpj)
WHERE mes_referencia = DATE '2024-09-01' AND s.situacao = 'Ativa'
  AND r.situacao IS DISTINCT FROM 'Ativa'
