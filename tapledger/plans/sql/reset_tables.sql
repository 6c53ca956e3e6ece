-- uses: publish_to_database
SELECT table_name,
       CASE table_name WHEN 'clean_bus_taps' THEN 19 WHEN 'clean_shelter_taps' THEN 18
                       WHEN 'report_route' THEN 6 ELSE 5 END AS column_count,
       row_count AS rows_before, 0::BIGINT AS rows_after
FROM publish_to_database
