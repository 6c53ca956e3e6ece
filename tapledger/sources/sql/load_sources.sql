-- uses: null_markers
WITH cells AS (
    SELECT 'shelter_taps' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shelter_taps)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bus_taps', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bus_taps)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'bus_assignments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bus_assignments)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'shelter_corridors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shelter_corridors)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'routes', * FROM routes
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), delivered AS (
    SELECT *, CASE WHEN text NOT IN (FROM null_markers) THEN text END AS value FROM cells
), declared AS (
    SELECT 'shelter_taps' AS table_name, column_name FROM (DESCRIBE shelter_taps)
    UNION ALL SELECT 'bus_taps', column_name FROM (DESCRIBE bus_taps)
    UNION ALL SELECT 'bus_assignments', column_name FROM (DESCRIBE bus_assignments)
    UNION ALL SELECT 'shelter_corridors', column_name FROM (DESCRIBE shelter_corridors)
    UNION ALL SELECT 'routes', column_name FROM (DESCRIBE routes)
)
SELECT table_name, column_name, count(delivered.table_name) AS row_count,
       count(delivered.table_name) - count(value) AS null_count,
       coalesce(sum(CASE
           WHEN column_name LIKE '%_int' OR column_name = 'corridor_code' THEN value::BIGINT
           WHEN column_name LIKE '%_boo' THEN value::BOOLEAN::INT
           WHEN column_name LIKE '%_flo' THEN (value::DOUBLE < 0)::INT
           ELSE length(value)
       END), 0)::BIGINT AS control_total
FROM declared LEFT JOIN delivered USING (table_name, column_name)
WHERE column_name != 'line_no'
GROUP BY ALL
