-- uses: customers
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY card_number_var ORDER BY tap_time, source, line_no) AS step
    FROM customers
    WHERE card_number_var IS NOT NULL AND tap_time IS NOT NULL AND gate_in_boo IS NOT NULL
)
SELECT i.source, i.line_no, i.card_number_var, i.tap_time AS start_time, i.site AS origin,
       o.line_no AS end_line_no, o.tap_time AS end_time, o.site AS destination,
       (epoch_us(o.tap_time) - epoch_us(i.tap_time)) // 1000000 AS duration_seconds,
       coalesce(i.fare_int, 0)::BIGINT + coalesce(o.fare_int, 0) AS trip_amount
FROM numbered i
LEFT JOIN (SELECT * FROM numbered WHERE NOT gate_in_boo) o
       ON o.card_number_var = i.card_number_var AND o.step = i.step + 1 AND o.source = i.source
      AND o.tap_time <= i.tap_time + INTERVAL 3 HOURS
WHERE i.gate_in_boo
