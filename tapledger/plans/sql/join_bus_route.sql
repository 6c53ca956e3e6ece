-- uses: join_bus_assignment
SELECT * FROM join_bus_assignment LEFT JOIN routes ON route_code IS NOT DISTINCT FROM rute_realisasi
