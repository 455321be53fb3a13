WITH earlier AS (
    WITH estabelecimentos AS (FROM estabelecimentos_anteriores),
         empresas AS (FROM empresas_anteriores),
         socios AS (FROM socios_anteriores)
    FROM ${delivered_values}
), paired AS (
    SELECT table_name, record_id, partner_id, partner_name, column_name,
           CASE WHEN bool_and(is_new) THEN 'added'
                WHEN bool_or(is_new) THEN 'changed'
                ELSE 'removed' END AS change,
           max(content) FILTER (NOT is_new) AS old_value,
           max(content) FILTER (is_new) AS new_value
    FROM (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM ${delivered_values})
    GROUP BY table_name, record_id, partner_id, partner_name, column_name
)
FROM paired
WHERE old_value IS DISTINCT FROM new_value
