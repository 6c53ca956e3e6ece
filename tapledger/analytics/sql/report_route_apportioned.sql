-- uses: taps_per_route
SELECT tanggal, route_code, gate_in_boo, sum(share) AS tap_share,
       sum(share * coalesce(fare_int, 0)) AS amount_share
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY source, line_no) AS share FROM taps_per_route)
WHERE tanggal IS NOT NULL AND gate_in_boo IS NOT NULL
GROUP BY ALL
