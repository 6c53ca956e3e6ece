-- uses: customers, dated_assignments
WITH coded AS (
    SELECT c.*, rute_realisasi AS lookup_code
    FROM (SELECT * FROM customers WHERE source = 'bus') c
    LEFT JOIN dated_assignments a
           ON a.tanggal IS NOT DISTINCT FROM c.tanggal AND a.site IS NOT DISTINCT FROM c.site
    UNION ALL
    SELECT c.*, CAST(corridor_code AS VARCHAR)
    FROM (SELECT * FROM customers WHERE source = 'shelter') c
    LEFT JOIN shelter_corridors s ON s.shelter_name_var IS NOT DISTINCT FROM c.site
)
SELECT coded.* EXCLUDE (lookup_code), coalesce(route_code, 'UNKNOWN') AS route_code,
       coalesce(route_name, 'UNKNOWN') AS route_name
FROM coded LEFT JOIN routes ON route_code IS NOT DISTINCT FROM lookup_code
