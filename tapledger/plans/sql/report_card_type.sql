-- uses: customers
SELECT tanggal, card_type_var, gate_in_boo, count(uuid) AS jumlah_pelanggan,
       coalesce(sum(fare_int), 0)::BIGINT AS total_amount
FROM customers
WHERE tanggal IS NOT NULL AND card_type_var IS NOT NULL AND gate_in_boo IS NOT NULL
GROUP BY ALL
