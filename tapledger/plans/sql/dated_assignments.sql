-- uses: parsed_bodies
SELECT line_no, CAST(strptime(tanggal_realisasi, '%m/%d/%Y') AS DATE) AS tanggal, bus_body_no,
       standard AS site, rute_realisasi
FROM bus_assignments LEFT JOIN parsed_bodies ON typed = bus_body_no
