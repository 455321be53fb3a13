WITH listed AS (
    SELECT nome_plano, cnpj, if(count(*) FILTER (situacao = 'Ativa') > 0, 'active', 'other') AS was
    FROM situacoes_anteriores
    WHERE mes_referencia = DATE '2024-09-01' AND cnpj IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT nome_plano, coalesce(was, 'absent') AS earlier,
           CASE active WHEN true THEN 'active' WHEN false THEN 'other' ELSE 'absent' END AS today
    FROM listed FULL JOIN ${plan_sites} USING (nome_plano, cnpj)
)
SELECT nome_plano,
       count(*) FILTER (earlier = 'active') AS previous_active,
       count(*) FILTER (earlier = 'active' AND today = 'active') AS stayed,
       count(*) FILTER (earlier = 'active' AND today = 'other') AS closed,
       count(*) FILTER (earlier = 'active' AND today = 'absent') AS departed,
       count(*) FILTER (earlier = 'other' AND today = 'active') AS reactivated,
       count(*) FILTER (earlier = 'absent' AND today = 'active') AS entered,
       count(*) FILTER (today = 'active') AS current_active
FROM planos LEFT JOIN compared USING (nome_plano)
GROUP BY ALL
