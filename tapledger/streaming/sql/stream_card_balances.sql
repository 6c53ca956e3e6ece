-- uses: customers
SELECT card_number_var, count(*) AS taps, coalesce(sum(fare_int), 0)::BIGINT AS total_amount,
       last(balance_after_int ORDER BY tap_time, source, line_no)
           FILTER (balance_after_int IS NOT NULL) AS balance,
       max(tap_time) FILTER (balance_after_int IS NOT NULL) AS balance_time
FROM customers WHERE card_number_var IS NOT NULL AND tap_time IS NOT NULL GROUP BY ALL
