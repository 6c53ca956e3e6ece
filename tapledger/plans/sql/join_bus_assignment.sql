-- uses: coded_taps
SELECT line_no, tanggal, no_body_var_std, lookup_code AS rute_realisasi
FROM coded_taps WHERE source = 'bus'
