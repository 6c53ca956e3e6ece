-- uses: routed_taps
SELECT source, line_no, uuid, tanggal, route_code, route_name, gate_in_boo, fare_int FROM routed_taps
