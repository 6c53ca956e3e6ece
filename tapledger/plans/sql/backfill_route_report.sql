-- uses: report_route, report_route_normalized
SELECT tanggal, route_code, route_name, gate_in_boo,
       CASE WHEN o.total_amount IS NULL THEN 'insert' WHEN n.total_amount IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
       o.jumlah_pelanggan AS old_taps, o.total_amount AS old_amount,
       n.jumlah_pelanggan AS new_taps, n.total_amount AS new_amount
FROM report_route o
FULL JOIN report_route_normalized n USING (tanggal, route_code, route_name, gate_in_boo)
WHERE old_taps IS DISTINCT FROM new_taps OR old_amount IS DISTINCT FROM new_amount
