-- uses: customers
WITH RECURSIVE busy AS (
    SELECT floor(latitude * 1000)::INT AS y, floor(longitude * 1000)::INT AS x, count(*) AS taps
    FROM customers WHERE source = 'bus' AND gate_in_boo AND is_located
    GROUP BY 1, 2 QUALIFY taps >= avg(taps) OVER ()
), reached AS (
    SELECT y AS cell_lat, x AS cell_lon, taps AS boardings, * FROM busy
    UNION
    SELECT cell_lat, cell_lon, boardings, b.*
    FROM reached r JOIN busy b ON b.y BETWEEN r.y - 1 AND r.y + 1 AND b.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT cell_lat, cell_lon, boardings, min(y) AS hotspot_lat, first(x ORDER BY y, x) AS hotspot_lon,
       count(*) AS hotspot_cells, sum(taps)::BIGINT AS hotspot_boardings
FROM reached GROUP BY ALL
