-- uses: coded_taps
WITH unrouted AS (
    SELECT source, line_no, tanggal, site, fare_int, bool_or(matched) AS matched
    FROM coded_taps LEFT JOIN routes ON route_code = lookup_code
    WHERE tanggal IS NOT NULL AND gate_in_boo IS NOT NULL
    GROUP BY ALL
    HAVING bool_and(coalesce(route_code, 'UNKNOWN') = 'UNKNOWN')
), explained AS (
    SELECT *, CASE WHEN matched THEN 'route_not_listed'
                   WHEN site IS NULL THEN 'missing_key'
                   WHEN source = 'shelter' THEN 'shelter_not_listed'
                   WHEN EXISTS (FROM dated_assignments a WHERE a.tanggal = u.tanggal AND a.site = u.site)
                   THEN 'body_spelling'
                   ELSE 'no_assignment' END AS cause
    FROM unrouted u
)
SELECT tanggal, source, cause, count(*) AS taps, coalesce(sum(fare_int), 0)::BIGINT AS total_amount
FROM explained GROUP BY ALL
