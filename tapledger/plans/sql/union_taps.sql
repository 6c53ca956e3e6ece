-- uses: customers
SELECT source, line_no, uuid, tanggal, card_type_var, gate_in_boo, fare_int FROM customers
