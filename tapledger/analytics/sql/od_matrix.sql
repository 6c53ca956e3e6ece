-- uses: pair_trips
SELECT origin, destination, count(*) AS trips, count(DISTINCT card_number_var) AS cards,
       sum(trip_amount)::BIGINT AS total_amount,
       quantile_cont(duration_seconds, 0.5) AS median_seconds,
       quantile_cont(duration_seconds, 0.9) AS p90_seconds
FROM pair_trips WHERE source = 'shelter' AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
