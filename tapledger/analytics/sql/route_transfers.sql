-- uses: journey_trips, taps_per_route
WITH routed AS (
    SELECT * FROM journey_trips JOIN (
        SELECT source, line_no, coalesce(min(nullif(route_code, 'UNKNOWN')), 'UNKNOWN') AS route
        FROM taps_per_route GROUP BY ALL
    ) USING (source, line_no)
)
SELECT a.route AS from_route, b.route AS to_route, count(*) AS transfers,
       count(DISTINCT a.card_number_var) AS cards,
       avg((epoch_us(b.start_time) - epoch_us(a.end_time)) // 1000000) AS mean_wait_seconds
FROM routed a
JOIN routed b ON b.card_number_var = a.card_number_var AND b.journey_no = a.journey_no
             AND b.step = a.step + 1
GROUP BY ALL
