-- uses: routed_taps
SELECT tanggal, route_code, route_name, gate_in_boo, count(uuid) AS jumlah_pelanggan,
       coalesce(sum(fare_int), 0)::BIGINT AS total_amount
FROM routed_taps
WHERE tanggal IS NOT NULL AND gate_in_boo IS NOT NULL
GROUP BY ALL
