-- uses: report_card_type, report_fare, report_route
SELECT 'route' AS report, tanggal, route_code AS group_key, route_name, gate_in_boo,
       jumlah_pelanggan, total_amount
FROM report_route
UNION ALL
SELECT 'card_type', tanggal, card_type_var, NULL, gate_in_boo, jumlah_pelanggan, total_amount
FROM report_card_type
UNION ALL
SELECT 'fare', tanggal, CAST(tarif AS VARCHAR), NULL, gate_in_boo, jumlah_pelanggan, total_amount
FROM report_fare
