-- uses: customers
SELECT source, line_no, tanggal, site, card_number_var, fare_int,
       balance_before_int::BIGINT - balance_after_int AS debited, debited - fare_int AS difference
FROM customers WHERE debited != fare_int
