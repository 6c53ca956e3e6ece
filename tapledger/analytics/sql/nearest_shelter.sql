-- uses: shelter_locations
WITH taken AS (
    SELECT * FROM customers WHERE source = 'bus' AND is_located
), nearest AS (
    SELECT line_no, s.shelter_name_var,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(s.latitude - t.latitude) / 2) ** 2
               + cos(radians(s.latitude)) * cos(radians(t.latitude))
                 * sin(radians(s.longitude - t.longitude) / 2) ** 2))) AS distance_m
    FROM taken t JOIN shelter_locations s ON s.latitude BETWEEN t.latitude - 0.01 AND t.latitude + 0.01
    WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY distance_m, s.shelter_name_var) = 1
)
SELECT line_no, tanggal, gate_in_boo, nearest.shelter_name_var, distance_m
FROM taken LEFT JOIN nearest USING (line_no)
