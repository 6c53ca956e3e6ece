-- uses: line_values
WITH files AS (
    SELECT feed, file_name,
           count(DISTINCT line_no) - 1 AS data_lines,
           coalesce(string_agg(name, ',' ORDER BY name) FILTER (is_header AND is_missing), '') AS missing,
           count(DISTINCT line_no) FILTER (is_malformed) AS malformed,
           count(DISTINCT line_no) FILTER (is_unreadable AND NOT is_malformed) AS unreadable,
           min(line_no) FILTER (is_unreadable OR is_malformed) AS first_bad
    FROM line_values GROUP BY ALL
)
SELECT feed, file_name, data_lines, missing AS missing_columns,
       CASE WHEN missing = '' THEN malformed END AS malformed_lines,
       CASE WHEN missing = '' THEN unreadable END AS bad_value_lines,
       CASE WHEN missing = '' THEN first_bad END AS first_bad_line,
       missing = '' AND first_bad IS NULL AS loadable
FROM files
