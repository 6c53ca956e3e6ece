-- DuckDB's levenshtein() counts bytes, so each pair is first respelled in one-byte characters.
WITH unlisted AS (
    SELECT shelter_name_var, count(*) AS tap_rows
    FROM shelter_taps ANTI JOIN shelter_corridors USING (shelter_name_var)
    WHERE shelter_name_var IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT u.shelter_name_var, s.shelter_name_var AS suggested_name,
           trim(regexp_replace(lower(u.shelter_name_var), '[\pZ\t-\r\x85]+', ' ', 'g')) AS typed,
           trim(regexp_replace(lower(s.shelter_name_var), '[\pZ\t-\r\x85]+', ' ', 'g')) AS listed
    FROM unlisted u JOIN shelter_corridors s ON s.shelter_name_var IS NOT NULL
), alphabets AS (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(typed || listed, ''))), '') AS wide,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)) AS narrow
    FROM pairs WHERE abs(length(typed) - length(listed)) <= 2
), closest AS (
    SELECT shelter_name_var, suggested_name,
           levenshtein(translate(typed, wide, narrow), translate(listed, wide, narrow))::INT AS edit_distance
    FROM alphabets WHERE edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY shelter_name_var ORDER BY edit_distance, suggested_name) = 1
)
SELECT * FROM unlisted LEFT JOIN closest USING (shelter_name_var)
