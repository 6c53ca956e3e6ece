-- uses: dated_assignments
SELECT table_name, tanggal, lookup_key, count(*) AS row_count,
       count(DISTINCT [target]) AS distinct_targets
FROM (
    SELECT 'bus_assignments', tanggal, site, rute_realisasi FROM dated_assignments
    UNION ALL SELECT 'routes', NULL, route_code, route_name FROM routes
    UNION ALL SELECT 'shelter_corridors', NULL, shelter_name_var, corridor_code::VARCHAR
              FROM shelter_corridors
) AS entries(table_name, tanggal, lookup_key, target)
GROUP BY ALL HAVING count(*) > 1
