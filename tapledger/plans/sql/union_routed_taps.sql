-- uses: coded_taps
SELECT source, line_no, uuid, tanggal, route_code, route_name, gate_in_boo, fare_int
FROM coded_taps LEFT JOIN routes ON route_code IS NOT DISTINCT FROM lookup_code
