-- The row that counts for each plan, site and month.
SELECT nome_plano, cnpj, mes_referencia, situacao
FROM situacoes_anteriores
WHERE cnpj IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY nome_plano, cnpj, mes_referencia ORDER BY gravado_em DESC, situacao NULLS LAST
)
