-- uses: customers
WITH RECURSIVE taken AS (
    SELECT tanggal, site, tap_time, gate_in_boo,
           row_number() OVER (PARTITION BY tanggal, site ORDER BY tap_time, line_no) AS step
    FROM customers
    WHERE source = 'bus' AND tap_time IS NOT NULL AND site IS NOT NULL AND gate_in_boo IS NOT NULL
), loads AS (
    SELECT *, gate_in_boo::BIGINT AS riders FROM taken WHERE step = 1
    UNION ALL
    SELECT t.*, CASE WHEN t.gate_in_boo THEN riders + 1 ELSE greatest(riders - 1, 0) END
    FROM loads l JOIN taken t ON t.tanggal = l.tanggal AND t.site = l.site AND t.step = l.step + 1
)
SELECT tanggal, site AS no_body_var_std, count(*) FILTER (gate_in_boo) AS boardings,
       count(*) FILTER (NOT gate_in_boo) AS alightings, max(riders) AS peak_load,
       first(tap_time ORDER BY riders DESC, step) AS peak_time, arg_max(riders, step) AS closing_load
FROM loads GROUP BY ALL
