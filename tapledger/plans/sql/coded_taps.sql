-- uses: customers, dated_assignments
SELECT c.*, corridor_code, coalesce(rute_realisasi, CAST(corridor_code AS VARCHAR)) AS lookup_code,
       a.line_no IS NOT NULL OR s.listed IS NOT NULL AS matched
FROM customers c
LEFT JOIN (SELECT *, 'bus' AS feed FROM dated_assignments) a
       ON a.feed = c.source AND a.tanggal IS NOT DISTINCT FROM c.tanggal
      AND a.bus_body_no IS NOT DISTINCT FROM c.site
LEFT JOIN (SELECT *, 'shelter' AS listed FROM shelter_corridors) s
       ON s.listed = c.source AND s.shelter_name_var IS NOT DISTINCT FROM c.site
