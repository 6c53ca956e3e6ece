-- uses: customers
SELECT tanggal, fare_int AS tarif, gate_in_boo, count(uuid) AS jumlah_pelanggan,
       sum(fare_int)::BIGINT AS total_amount
FROM customers
WHERE tanggal IS NOT NULL AND fare_int IS NOT NULL AND gate_in_boo IS NOT NULL
GROUP BY ALL
