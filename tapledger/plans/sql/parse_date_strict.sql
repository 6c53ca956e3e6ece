-- uses: dated_assignments
SELECT line_no, tanggal AS tanggal_realisasi, bus_body_no, rute_realisasi FROM dated_assignments
