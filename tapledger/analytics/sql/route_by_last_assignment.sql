-- uses: customers, dated_assignments
SELECT c.line_no, c.tanggal, c.site, a.tanggal AS assigned_on, rute_realisasi
FROM customers c
LEFT JOIN (SELECT * FROM dated_assignments WHERE rute_realisasi IS NOT NULL) a
       ON a.site = c.site AND a.tanggal BETWEEN c.tanggal - 7 AND c.tanggal
WHERE source = 'bus' AND c.tanggal IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.line_no ORDER BY a.tanggal DESC, a.line_no DESC) = 1
