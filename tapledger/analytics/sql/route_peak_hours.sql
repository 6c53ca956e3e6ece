-- uses: taps_per_route
WITH hours AS (
    SELECT route_code, CASE WHEN isodow(tanggal) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
           hour(tap_time)::INT AS hour_of_day, count(*) AS boardings
    FROM taps_per_route WHERE gate_in_boo AND tap_time IS NOT NULL GROUP BY ALL
)
SELECT *, boardings / sum(boardings) OVER (PARTITION BY route_code, day_type) AS boarding_share,
       rank() OVER (PARTITION BY route_code, day_type ORDER BY boardings DESC, hour_of_day) = 1 AS is_peak
FROM hours
