-- uses: customers, dated_assignments, match_unknown_shelters
WITH found AS (
    SELECT source, c.line_no, route_code,
           CASE WHEN a.tanggal = c.tanggal THEN 'listed' ELSE 'earlier_assignment' END AS basis
    FROM customers c
    JOIN dated_assignments a
      ON a.site = no_body_var_std AND a.tanggal BETWEEN c.tanggal - 7 AND c.tanggal
    JOIN routes ON route_code = rute_realisasi
    QUALIFY row_number() OVER (PARTITION BY c.line_no ORDER BY a.tanggal DESC, a.line_no DESC) = 1
    UNION ALL
    SELECT source, line_no, route_code,
           CASE WHEN suggested_name IS NULL THEN 'listed' ELSE 'corrected_name' END
    FROM customers c
    LEFT JOIN match_unknown_shelters USING (shelter_name_var)
    JOIN shelter_corridors s ON s.shelter_name_var = coalesce(suggested_name, c.shelter_name_var)
    JOIN routes ON route_code = corridor_code::VARCHAR
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY corridor_code) = 1
)
SELECT tanggal, coalesce(route_code, 'UNKNOWN') AS route_code, gate_in_boo,
       coalesce(basis, 'nothing') AS basis, count(uuid) AS jumlah_pelanggan,
       coalesce(sum(fare_int), 0)::BIGINT AS total_amount
FROM customers LEFT JOIN found USING (source, line_no)
WHERE tanggal IS NOT NULL AND gate_in_boo IS NOT NULL
GROUP BY ALL
