-- uses: customers, dated_assignments
WITH latest AS (
    SELECT tanggal, site, arg_max(rute_realisasi, line_no) AS assigned_route
    FROM dated_assignments SEMI JOIN routes ON route_code = rute_realisasi
    WHERE tanggal IS NOT NULL AND site IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT tanggal, coalesce(assigned_route, 'UNKNOWN') AS route_code, count(DISTINCT site) AS buses,
           count(*) FILTER (line_no IS NULL) AS buses_without_taps,
           count(*) FILTER (gate_in_boo) AS boardings,
           coalesce(sum(fare_int), 0)::BIGINT AS total_amount
    FROM latest
    FULL JOIN (SELECT * FROM customers WHERE source = 'bus' AND tanggal IS NOT NULL) USING (tanggal, site)
    GROUP BY ALL
)
SELECT *, boardings / nullif(buses, 0) AS boardings_per_bus FROM counted
