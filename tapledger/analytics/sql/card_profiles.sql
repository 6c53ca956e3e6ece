-- uses: customers
WITH taken AS (
    SELECT * FROM customers WHERE card_number_var IS NOT NULL AND tap_time IS NOT NULL
), day_starts AS (
    SELECT card_number_var, tanggal, first(site ORDER BY tap_time, line_no) AS home_shelter
    FROM taken WHERE source = 'shelter' AND gate_in_boo AND site IS NOT NULL GROUP BY ALL
), homes AS (
    SELECT card_number_var, home_shelter, count(*) AS days FROM day_starts GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY card_number_var ORDER BY days DESC, home_shelter) = 1
)
SELECT card_number_var, min(tap_time) AS first_seen, max(tap_time) AS last_seen,
       count(DISTINCT tanggal) AS active_days, count(*) FILTER (source = 'bus') AS bus_tap_count,
       count(*) FILTER (source = 'shelter') AS shelter_tap_count,
       coalesce(sum(fare_int), 0)::BIGINT AS total_amount, home_shelter, coalesce(days, 0) AS home_days
FROM taken LEFT JOIN homes USING (card_number_var) GROUP BY ALL
