-- uses: pair_trips
SELECT line_no, card_number_var, start_time, origin, destination,
       nullif(coalesce(lead(origin) OVER card_day, first_value(origin) OVER card_day), origin)
           AS chained_destination
FROM pair_trips WHERE source = 'shelter' AND origin IS NOT NULL
WINDOW card_day AS (PARTITION BY card_number_var, start_time::DATE ORDER BY start_time, line_no)
