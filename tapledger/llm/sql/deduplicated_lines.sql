WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT doc_id, line_no AS first_line, max(line_no) OVER three AS last_line,
           list(content) OVER three AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM windows WHERE len(contents) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no FROM later
), spans AS (
    SELECT doc_id, min(line_no) AS first_line, max(line_no) + 1 AS end_line
    FROM (SELECT *, line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS run FROM covered)
    GROUP BY doc_id, run
), removed AS (
    SELECT doc_id, sum(end_line - first_line) AS removed_lines,
           string_agg(first_line || ':' || end_line, ',' ORDER BY first_line) AS removed_spans
    FROM spans GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS remaining, count(*) AS kept_lines
    FROM lines ANTI JOIN covered USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id,
       CASE WHEN text IS NOT NULL THEN coalesce(remaining, '') END AS text,
       (coalesce(kept_lines, 0) + coalesce(removed_lines, 0))::INTEGER AS n_lines,
       coalesce(removed_lines, 0)::INTEGER AS removed_lines,
       coalesce(removed_spans, '') AS removed_spans
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN removed USING (doc_id)
