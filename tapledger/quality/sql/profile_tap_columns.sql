WITH cells AS (
    SELECT 'bus' AS source, column_name, value
    FROM bus_taps UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('uuid|waktu|_var|_txt|_dtm')))
    UNION ALL
    SELECT 'shelter', column_name, value
    FROM shelter_taps UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('uuid|waktu|_var|_txt|_dtm')))
), counted AS (
    SELECT *, nullif(count(value) OVER (PARTITION BY source, column_name, value), 0) AS copies FROM cells
)
SELECT source, column_name, count(counted.source) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, '[\pZ\t-\r\x85]*')) AS blank_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY copies DESC NULLS LAST, value) AS top_value, max(copies) AS top_count
FROM (SELECT 'bus' AS source, * FROM (DESCRIBE bus_taps)
      UNION ALL SELECT 'shelter', * FROM (DESCRIBE shelter_taps))
LEFT JOIN counted USING (source, column_name)
WHERE column_type = 'VARCHAR' GROUP BY ALL
