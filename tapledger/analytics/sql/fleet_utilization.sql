-- uses: customers, dated_assignments
WITH tapped AS (
    SELECT tanggal, site, count(*) AS tap_count, sum(fare_int) AS amount
    FROM customers WHERE source = 'bus' GROUP BY ALL
), assigned AS (
    SELECT tanggal, site, count(DISTINCT rute_realisasi) AS route_count
    FROM dated_assignments GROUP BY ALL
)
SELECT tanggal, site AS no_body_var_std, coalesce(route_count, 0) AS assigned_routes,
       coalesce(tap_count, 0) AS taps, coalesce(amount, 0)::BIGINT AS total_amount,
       CASE WHEN tap_count IS NULL THEN 'no_taps' WHEN route_count IS NULL THEN 'unassigned'
            ELSE 'in_service' END AS bus_state
FROM tapped FULL JOIN assigned USING (tanggal, site)
WHERE tanggal IS NOT NULL AND site IS NOT NULL
