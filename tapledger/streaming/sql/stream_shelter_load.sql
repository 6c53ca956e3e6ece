-- uses: customers
WITH windowed AS (
    SELECT shelter_name_var, gate_in_boo,
           time_bucket(INTERVAL 5 MINUTES, tap_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM customers
    WHERE shelter_name_var IS NOT NULL AND tap_time IS NOT NULL AND gate_in_boo IS NOT NULL
)
SELECT shelter_name_var, window_start, window_start + INTERVAL 15 MINUTES AS window_end,
       count(*) FILTER (gate_in_boo) AS entries, count(*) FILTER (NOT gate_in_boo) AS exits
FROM windowed GROUP BY ALL
