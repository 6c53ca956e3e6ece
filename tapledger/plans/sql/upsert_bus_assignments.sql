-- uses: dated_assignments
SELECT tanggal, site AS no_body_var_std, rute_realisasi, line_no,
       min(line_no) OVER bus_day AS first_line_no
FROM dated_assignments
WHERE tanggal IS NOT NULL AND site IS NOT NULL
WINDOW bus_day AS (PARTITION BY tanggal, site)
QUALIFY line_no = max(line_no) OVER bus_day
