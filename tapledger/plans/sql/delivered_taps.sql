-- uses: prepared_bus_taps, prepared_shelter_taps
SELECT * RENAME (waktu_transaksi AS tap_time, p_latitude_flo AS latitude, p_longitude_flo AS longitude),
       CAST(waktu_transaksi AS DATE) AS tanggal,
       p_latitude_flo BETWEEN -90 AND 90 AND p_longitude_flo BETWEEN -180 AND 180
           AND NOT (p_latitude_flo = 0 AND p_longitude_flo = 0) AS is_located,
       line_no = min(line_no) OVER (PARTITION BY source, uuid) AS is_first
FROM (
    SELECT 'bus' AS source, no_body_var_std AS site, * FROM prepared_bus_taps
    UNION ALL BY NAME
    SELECT 'shelter' AS source, shelter_name_var AS site, * FROM prepared_shelter_taps
)
