-- uses: customers
SELECT tanggal, source, count(*) FILTER (on_time) AS on_time_taps,
       count(*) FILTER (NOT on_time) AS late_taps, count(*) - count(insert_on_dtm) AS undated_taps,
       coalesce(sum(fare_int) FILTER (on_time), 0)::BIGINT AS on_time_amount,
       coalesce(sum(fare_int) FILTER (NOT on_time), 0)::BIGINT AS late_amount,
       max(insert_on_dtm) AS last_inserted
FROM (SELECT *, insert_on_dtm < (tanggal + 1) + TIME '07:00:00' AS on_time FROM customers)
WHERE tanggal IS NOT NULL GROUP BY ALL
