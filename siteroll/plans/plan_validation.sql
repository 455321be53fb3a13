WITH cities AS (
    SELECT nome_plano, entry, count(*) AS listed,
           (SELECT count(*) FROM municipios WHERE descricao = entry) AS known
    FROM planos, unnest(cidades) AS entries(entry)
    GROUP BY nome_plano, entry
), activities AS (
    SELECT nome_plano, entry, count(*) AS listed,
           (SELECT count(*) FROM cnaes WHERE id = entry) AS known
    FROM planos p, unnest(p.cnaes) AS entries(entry)
    GROUP BY nome_plano, entry
)
SELECT nome_plano, 'unknown_city' AS problem, entry FROM cities WHERE known = 0 AND entry NOTNULL
UNION SELECT nome_plano, 'ambiguous_city', entry FROM cities WHERE known > 1
UNION SELECT nome_plano, 'repeated_city', entry FROM cities WHERE listed > 1 AND entry NOTNULL
UNION SELECT nome_plano, 'unknown_activity', entry FROM activities WHERE known = 0 AND entry NOTNULL
UNION SELECT nome_plano, 'repeated_activity', entry FROM activities
      WHERE listed > 1 AND entry NOTNULL
UNION SELECT nome_plano, 'null_entry', NULL FROM cities WHERE entry IS NULL
UNION SELECT nome_plano, 'null_entry', NULL FROM activities WHERE entry IS NULL
UNION SELECT nome_plano, 'no_cities', NULL FROM planos ANTI JOIN cities USING (nome_plano)
UNION SELECT nome_plano, 'no_activities', NULL FROM planos ANTI JOIN activities USING (nome_plano)
UNION SELECT nome_plano, 'no_sites', NULL FROM planos ANTI JOIN ${plan_sites} USING (nome_plano)
