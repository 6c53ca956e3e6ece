-- uses: journey_trips
SELECT card_number_var, journey_no, min(start_time) AS start_time, first(origin ORDER BY step) AS origin,
       last(coalesce(end_time, start_time) ORDER BY step) AS last_time,
       last(destination ORDER BY step) AS destination, count(*) AS trips,
       count(*) FILTER (source = 'bus') AS bus_trips, sum(trip_amount)::BIGINT AS total_amount
FROM journey_trips GROUP BY card_number_var, journey_no
