-- Every typed body number with the stages of its standard form. DuckDB's upper() leaves the sharp s.
WITH typed AS (
    SELECT no_body_var AS typed FROM bus_taps UNION SELECT bus_body_no FROM bus_assignments
), tidied AS (
    SELECT typed,
           regexp_replace(upper(replace(typed, 'ß', 'ss')),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS tidied,
           regexp_replace(tidied, '[^A-Z0-9\pZ\t-\r\x85]', '', 'g') AS unpunctuated
    FROM typed
), parts AS (
    SELECT *,
           nullif(regexp_extract(unpunctuated, '([A-Z]+)[\pZ\t-\r\x85]*([0-9]+)', 1), '') AS letters,
           nullif(regexp_extract(unpunctuated, '([A-Z]+)[\pZ\t-\r\x85]*([0-9]+)', 2), '') AS digits
    FROM tidied
)
SELECT *,
       letters || '-' || repeat('0', 3 - length(digits)) || digits AS code,
       coalesce(code, tidied) AS standard
FROM parts
