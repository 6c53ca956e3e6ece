-- uses: validate_source_files
WITH accepted AS (
    SELECT line_no, file_name, map_from_entries(list((name, value))) AS v
    FROM line_values JOIN validate_source_files USING (feed, file_name)
    WHERE feed = 'bus_assignments' AND loadable AND NOT is_header
    GROUP BY ALL
)
SELECT line_no, file_name, strptime(v['tanggal_realisasi'], '%m/%d/%Y')::DATE AS tanggal_realisasi,
       v['bus_body_no'] AS bus_body_no, v['rute_realisasi'] AS rute_realisasi
FROM accepted
