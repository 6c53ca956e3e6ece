-- uses: customers
SELECT source, line_no, uuid, tap_time, tanggal, site, card_number_var, card_type_var, fare_int,
       gate_in_boo
FROM customers
