-- uses: transactions
SELECT source, line_no, uuid, tap_time, site, card_number_var, fare_int, is_pelanggan
FROM transactions
