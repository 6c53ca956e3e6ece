-- The non-empty lines of the known feeds, and each header, with their fields and the header's.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header
    FROM source_lines WHERE feed IN ('shelter_taps', 'bus_taps', 'bus_assignments')
), records AS (
    SELECT *, CASE WHEN is_header AND line_text[1] = chr(65279) THEN line_text[2:]
                   ELSE line_text END || ',' AS record
    FROM marked WHERE is_header OR line_text != ''
), split AS (
    SELECT *, CASE WHEN regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(record, '("([^"]|"")*"|[^",]*),', 1),
        lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) END AS fields
    FROM records
)
SELECT *, first_value(fields) OVER (PARTITION BY feed, file_name ORDER BY line_no) AS names
FROM split
