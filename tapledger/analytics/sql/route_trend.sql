-- uses: taps_per_route
WITH days AS (
    SELECT route_code, tanggal, count(*) AS boardings
    FROM taps_per_route WHERE gate_in_boo AND tanggal IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(e.boardings) FILTER (e.tanggal > d.tanggal - 7) / 7 AS average_7d,
       coalesce(max(e.boardings) FILTER (e.tanggal = d.tanggal - 7), 0) AS week_ago,
       (d.boardings - week_ago) / nullif(week_ago, 0) AS weekly_change,
       (sum(e.boardings) FILTER (e.tanggal >= date_trunc('month', d.tanggal)))::BIGINT AS month_to_date
FROM days d JOIN days e ON e.route_code = d.route_code AND e.tanggal <= d.tanggal
GROUP BY d.route_code, d.tanggal, d.boardings
