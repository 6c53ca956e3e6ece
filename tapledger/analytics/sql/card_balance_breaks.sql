-- uses: customers
WITH steps AS (
    SELECT source, line_no, card_number_var, tap_time, lag(tap_time) OVER card AS previous_time,
           balance_before_int::BIGINT - lag(balance_after_int) OVER card AS balance_change
    FROM customers
    WHERE card_number_var IS NOT NULL AND tap_time IS NOT NULL
      AND balance_before_int IS NOT NULL AND balance_after_int IS NOT NULL
    WINDOW card AS (PARTITION BY card_number_var ORDER BY tap_time, source, line_no)
)
SELECT *, CASE WHEN balance_change > 0 THEN 'top_up' ELSE 'unexplained_debit' END AS kind
FROM steps WHERE balance_change != 0
