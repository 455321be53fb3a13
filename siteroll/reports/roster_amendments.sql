WITH old_roster AS (
    WITH estabelecimentos AS (FROM estabelecimentos_anteriores),
         empresas AS (FROM empresas_anteriores),
         socios AS (FROM socios_anteriores)
    FROM ${roster}
), both_rosters AS (
    SELECT 'old' AS side, COLUMNS(*)::VARCHAR FROM old_roster
    UNION ALL
    SELECT 'new', COLUMNS(*)::VARCHAR FROM ${roster}
), listed AS (
    SELECT side, nome_plano, cnpj, list_value(*COLUMNS(* EXCLUDE (side))) AS contents,
           list_value(UNPACK(alias(COLUMNS(* EXCLUDE (side))))) AS names
    FROM both_rosters
), changes AS (
    SELECT nome_plano, cnpj,
           CASE WHEN o.side IS NULL THEN 'entered'
                WHEN n.side IS NULL THEN 'left'
                ELSE 'changed' END AS change,
           list_filter(o.names, lambda _, i: o.contents[i] IS DISTINCT FROM n.contents[i]) AS names
    FROM (FROM listed WHERE side = 'old') o
    FULL JOIN (FROM listed WHERE side = 'new') n USING (nome_plano, cnpj)
    WHERE o.contents IS DISTINCT FROM n.contents
), records AS (
    SELECT nome_plano, cnpj, count(*) AS deliveries,
           bool_and(coalesce(e.uf = p.uf AND list_contains(p.cidades, m.descricao), false)) AS stays
    FROM changes
    JOIN planos p USING (nome_plano)
    JOIN (FROM estabelecimentos UNION ALL FROM estabelecimentos_anteriores) e USING (cnpj)
    LEFT JOIN municipios m ON m.id = e.cod_municipio
    GROUP BY nome_plano, cnpj
)
SELECT nome_plano, cnpj, change,
       CASE WHEN change = 'changed' THEN NULL
            WHEN deliveries < 2 THEN 'registry'
            WHEN stays THEN 'activity'
            ELSE 'location' END AS cause,
       CASE WHEN change = 'changed' THEN array_to_string(names, ',') END AS changed_columns
FROM changes JOIN records USING (nome_plano, cnpj)
