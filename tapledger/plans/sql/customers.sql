-- uses: transactions
SELECT * FROM transactions WHERE is_pelanggan
