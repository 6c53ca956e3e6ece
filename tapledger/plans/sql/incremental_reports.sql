-- uses: build_reports
WITH early AS (
    SELECT * FROM delivered_taps
    WHERE insert_on_dtm < TIMESTAMP '2026-04-06 07:00:00'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY source, uuid) AND is_pelanggan
), coded AS (
    SELECT e.*, rute_realisasi AS lookup_code
    FROM (SELECT * FROM early WHERE source = 'bus') e
    LEFT JOIN dated_assignments a ON a.tanggal = e.tanggal AND bus_body_no IS NOT DISTINCT FROM e.site
    UNION ALL
    SELECT e.*, CAST(corridor_code AS VARCHAR)
    FROM (SELECT * FROM early WHERE source = 'shelter') e
    LEFT JOIN shelter_corridors s ON s.shelter_name_var IS NOT DISTINCT FROM e.site
), previous AS (
    SELECT report, tanggal, group_key, route_name, gate_in_boo, count(uuid) AS previous_taps,
           coalesce(sum(fare_int), 0)::BIGINT AS previous_amount
    FROM (
        SELECT 'card_type' AS report, card_type_var AS group_key, * FROM early
        UNION ALL BY NAME
        SELECT 'fare' AS report, CAST(fare_int AS VARCHAR) AS group_key, * FROM early
        UNION ALL BY NAME
        SELECT 'route' AS report, coalesce(route_code, 'UNKNOWN') AS group_key,
               coalesce(route_name, 'UNKNOWN') AS route_name, coded.*
        FROM coded LEFT JOIN routes ON route_code IS NOT DISTINCT FROM lookup_code
    )
    GROUP BY ALL
)
SELECT r.*, previous_taps, previous_amount
FROM build_reports r
LEFT JOIN previous p
       ON p.report = r.report AND p.tanggal = r.tanggal AND p.group_key = r.group_key
      AND p.route_name IS NOT DISTINCT FROM r.route_name AND p.gate_in_boo = r.gate_in_boo
