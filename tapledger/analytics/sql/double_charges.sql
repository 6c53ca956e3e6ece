-- uses: customers
SELECT source, line_no, card_number_var, site, tap_time, fare_int,
       lag(line_no) OVER place AS previous_line_no,
       (epoch_us(tap_time) - epoch_us(lag(tap_time) OVER place)) // 1000000 AS gap_seconds
FROM customers
WHERE gate_in_boo AND fare_int > 0 AND card_number_var IS NOT NULL AND tap_time IS NOT NULL
  AND site IS NOT NULL
WINDOW place AS (PARTITION BY card_number_var, source, site ORDER BY tap_time, line_no)
QUALIFY tap_time <= lag(tap_time) OVER place + INTERVAL 60 SECONDS
