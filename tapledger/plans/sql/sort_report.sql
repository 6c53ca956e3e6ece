-- uses: report_route
SELECT *, row_number() OVER (PARTITION BY tanggal ORDER BY route_code, route_name, gate_in_boo)::INT
          AS position_in_day
FROM report_route
