-- uses: pair_trips
WITH marked AS (
    SELECT *, row_number() OVER card AS step,
           start_time <= lag(coalesce(end_time, start_time)) OVER card + INTERVAL 45 MINUTES AS continues
    FROM pair_trips
    WINDOW card AS (PARTITION BY card_number_var ORDER BY start_time, source, line_no)
)
SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY card_number_var ORDER BY step)
          AS journey_no
FROM marked
