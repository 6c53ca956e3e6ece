-- uses: coded_taps
SELECT source, line_no, uuid, tanggal, gate_in_boo, fare_int, lookup_code,
       coalesce(route_code, 'UNKNOWN') AS route_code, coalesce(route_name, 'UNKNOWN') AS route_name
FROM coded_taps LEFT JOIN routes ON route_code IS NOT DISTINCT FROM lookup_code
