-- uses: customers
WITH counted AS (
    SELECT shelter_name_var, tanggal, count(*) AS taps
    FROM customers SEMI JOIN shelter_corridors USING (shelter_name_var)
    WHERE gate_in_boo AND tanggal IS NOT NULL GROUP BY ALL
), every_day AS (
    SELECT shelter_name_var, unnest((SELECT list(DISTINCT tanggal) FROM counted)) AS tanggal
    FROM (SELECT DISTINCT shelter_name_var FROM counted)
), centred AS (
    SELECT shelter_name_var, tanggal, coalesce(taps, 0) AS boardings,
           median(boardings) OVER (PARTITION BY shelter_name_var, isodow(tanggal) > 5) AS usual_boardings
    FROM every_day LEFT JOIN counted USING (shelter_name_var, tanggal)
), spread AS (
    SELECT *, median(abs(boardings - usual_boardings))
              OVER (PARTITION BY shelter_name_var, isodow(tanggal) > 5) AS usual_deviation
    FROM centred
)
SELECT *, CASE WHEN abs(boardings - usual_boardings) <= 5 * greatest(usual_deviation, 1) THEN 'usual'
               WHEN boardings > usual_boardings THEN 'high' ELSE 'low' END AS verdict
FROM spread
