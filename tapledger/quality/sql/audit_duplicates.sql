SELECT 'bus_taps' AS table_name, count(*) AS rows_read,
       count(*) - count(DISTINCT [uuid]) AS duplicates_removed, count(DISTINCT [uuid]) AS rows_written
FROM bus_taps
UNION ALL
SELECT 'shelter_taps', count(*), count(*) - count(DISTINCT [uuid]), count(DISTINCT [uuid])
FROM shelter_taps
