-- uses: parsed_times
WITH kept AS (
    SELECT * FROM (
        SELECT 'bus' AS source, * FROM bus_taps
        UNION ALL BY NAME SELECT 'shelter' AS source, * FROM shelter_taps
    )
    QUALIFY line_no = min(line_no) OVER (PARTITION BY source, uuid)
), readings AS (
    SELECT source, column_name, text, time AS iso,
           CASE WHEN upper(status_var) = 'S' THEN fare_int END AS fare,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
                     AND text NOT LIKE '%/0000 %'
                THEN try_strptime(text, '%d/%m/%Y %H:%M') END AS day_first,
           CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND text NOT LIKE '%/0000 %'
                THEN try_strptime(text, '%m/%d/%Y %H:%M:%S') END AS month_first
    FROM kept UNPIVOT INCLUDE NULLS (text FOR column_name IN (waktu_transaksi, insert_on_dtm))
    LEFT JOIN parsed_times USING (text)
), labelled AS (
    SELECT *, coalesce(iso, day_first, month_first) AS time,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN iso IS NOT NULL THEN 'iso'
                WHEN day_first IS NOT NULL THEN 'd/M/yyyy H:mm'
                WHEN month_first IS NOT NULL THEN 'M/d/yyyy H:mm:ss'
                ELSE 'unreadable' END AS time_format
    FROM readings
)
SELECT source, column_name, time_format, time::DATE AS tanggal, count(*) AS row_count,
       coalesce(sum(fare), 0)::BIGINT AS total_amount, min(time) AS first_time, max(time) AS last_time
FROM labelled GROUP BY ALL
