WITH marked AS (
    SELECT *, lag([situacao]) OVER site IS DISTINCT FROM [situacao] AS starts_spell
    FROM ${monthly_statuses}
    WINDOW site AS (PARTITION BY nome_plano, cnpj ORDER BY mes_referencia)
), numbered AS (
    SELECT *, count_if(starts_spell) OVER (PARTITION BY nome_plano, cnpj ORDER BY mes_referencia)
                  AS spell
    FROM marked
)
SELECT nome_plano, cnpj, min(mes_referencia) AS valid_from,
       lead(min(mes_referencia)) OVER (PARTITION BY nome_plano, cnpj ORDER BY spell) AS valid_to,
       situacao, count(*) AS snapshots
FROM numbered
GROUP BY nome_plano, cnpj, spell, situacao
