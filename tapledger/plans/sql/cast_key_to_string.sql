-- uses: coded_taps
SELECT line_no, tanggal, shelter_name_var, corridor_code, lookup_code AS route_code_shelter
FROM coded_taps WHERE source = 'shelter'
