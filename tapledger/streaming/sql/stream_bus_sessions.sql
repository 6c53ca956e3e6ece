-- uses: customers
WITH marked AS (
    SELECT *, tap_time <= lag(tap_time) OVER (PARTITION BY site ORDER BY tap_time, line_no)
                          + INTERVAL 60 MINUTES AS continues
    FROM customers WHERE no_body_var_std IS NOT NULL AND tap_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
              OVER (PARTITION BY site ORDER BY tap_time, line_no) AS session_no
    FROM marked
)
SELECT no_body_var_std, min(tap_time) AS session_start, max(tap_time) AS session_end,
       count(*) AS taps, coalesce(sum(fare_int), 0)::BIGINT AS total_amount
FROM numbered GROUP BY no_body_var_std, session_no
