WITH cells AS (
    SELECT 'estabelecimentos' AS table_name, * FROM (SELECT COLUMNS(*)::TEXT FROM estabelecimentos)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'empresas', * FROM (SELECT COLUMNS(*)::TEXT FROM empresas)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'simples', * FROM (SELECT COLUMNS(*)::TEXT FROM simples)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'socios', * FROM (SELECT COLUMNS(*)::TEXT FROM socios)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value, max(copies) AS top_rows
FROM counted
GROUP BY ALL
