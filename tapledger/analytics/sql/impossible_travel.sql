-- uses: customers
WITH steps AS (
    SELECT card_number_var, tap_time, tanggal, radians(latitude) AS north, radians(longitude) AS east,
           radians(lag(latitude) OVER card) AS last_north, radians(lag(longitude) OVER card) AS last_east,
           (epoch_us(tap_time) - epoch_us(lag(tap_time) OVER card)) / 3600e6 AS hours
    FROM customers WHERE card_number_var IS NOT NULL AND tap_time IS NOT NULL AND is_located
    WINDOW card AS (PARTITION BY card_number_var ORDER BY tap_time, source, line_no)
), measured AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(sin((north - last_north) / 2) ** 2
                  + cos(north) * cos(last_north) * sin((east - last_east) / 2) ** 2))) AS km,
           km > 2 AND km > 120 * hours AS is_jump
    FROM steps
)
SELECT card_number_var, count(*) AS taps, count(*) FILTER (is_jump) AS jumps,
       count(DISTINCT tanggal) FILTER (is_jump) AS jump_days,
       min(tap_time) FILTER (is_jump) AS first_jump_time, max(km) FILTER (is_jump) AS max_jump_km
FROM measured GROUP BY ALL HAVING bool_or(is_jump)
