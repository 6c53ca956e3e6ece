-- uses: taps_per_route
SELECT tanggal, route_code, count(*) AS taps, count(DISTINCT card_number_var) AS cards,
       count(DISTINCT card_number_var) FILTER (tanggal = first_day) AS new_cards
FROM (SELECT *, min(tanggal) OVER (PARTITION BY route_code, card_number_var) AS first_day
      FROM taps_per_route)
WHERE tanggal IS NOT NULL AND card_number_var IS NOT NULL GROUP BY tanggal, route_code
