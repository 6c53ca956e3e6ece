-- uses: transactions
SELECT source, line_no, uuid, status_var, fare_int FROM transactions
