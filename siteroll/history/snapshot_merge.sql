WITH stored AS (
    FROM situacoes_anteriores
    WHERE cnpj IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cnpj ORDER BY mes_referencia DESC, gravado_em DESC, situacao NULLS LAST
    )
), incoming AS (
    FROM ${normalize_establishments} SEMI JOIN ${plan_sites} USING (cnpj)
)
SELECT cnpj, if(i.cnpj IS NULL, s.situacao, i.situacao) AS situacao,
       if(i.cnpj IS NULL, s.mes_referencia, DATE '2024-10-01') AS mes_referencia,
       s.situacao AS previous_situacao,
       CASE WHEN i.cnpj IS NULL THEN 'retained'
            WHEN s.cnpj IS NULL THEN 'inserted'
            WHEN i.situacao IS DISTINCT FROM s.situacao THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored s FULL JOIN incoming i USING (cnpj)
