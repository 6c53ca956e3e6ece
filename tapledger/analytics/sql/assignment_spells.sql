-- uses: dated_assignments
WITH days AS (
    SELECT DISTINCT site, rute_realisasi, tanggal FROM dated_assignments
    WHERE site IS NOT NULL AND rute_realisasi IS NOT NULL AND tanggal IS NOT NULL
), first_days AS (
    FROM days EXCEPT SELECT site, rute_realisasi, tanggal + 1 FROM days
), last_days AS (
    FROM days EXCEPT SELECT site, rute_realisasi, tanggal - 1 FROM days
)
SELECT site AS no_body_var_std, rute_realisasi, f.tanggal AS valid_from, min(l.tanggal) AS valid_to,
       (min(l.tanggal) - f.tanggal + 1)::INT AS day_count
FROM first_days f JOIN last_days l USING (site, rute_realisasi)
WHERE l.tanggal >= f.tanggal GROUP BY 1, 2, 3
