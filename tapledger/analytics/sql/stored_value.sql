-- uses: customers
WITH taps AS (
    SELECT card_number_var, tanggal, card_type_var,
           CASE WHEN balance_after_int BETWEEN -2147483646 AND 2147483646
                THEN balance_after_int END AS balance,
           row_number() OVER (ORDER BY tap_time, source, line_no) AS position
    FROM customers WHERE card_number_var IS NOT NULL AND tap_time IS NOT NULL
), used AS (
    SELECT DISTINCT tanggal FROM taps
    QUALIFY count(balance) OVER (PARTITION BY card_number_var ORDER BY tanggal) > 0
), days AS (
    SELECT tanggal + unnest(range(CASE WHEN gap <= 32 THEN gap ELSE 1 END))::INTEGER AS day
    FROM (SELECT tanggal, lead(tanggal) OVER (ORDER BY tanggal) - tanggal AS gap FROM used)
), held AS (
    SELECT day, coalesce(arg_max(card_type_var, position), 'UNKNOWN') AS kind,
           arg_max(balance, position) AS last_balance
    FROM days JOIN taps ON tanggal <= day
    GROUP BY day, card_number_var HAVING count(balance) > 0
), totals AS (
    SELECT day AS tanggal, kind AS card_type_var, count(last_balance) AS cards,
           coalesce(sum(last_balance), 0)::BIGINT AS stored_value
    FROM days JOIN (SELECT kind, min(day) AS first_day FROM held GROUP BY kind) ON day >= first_day
    LEFT JOIN held USING (day, kind)
    GROUP BY ALL
)
SELECT *, stored_value - lag(stored_value, 1, 0) OVER (PARTITION BY card_type_var ORDER BY tanggal)
          AS value_change
FROM totals
