-- uses: customers
SELECT shelter_name_var, count(line_no) AS position_count,
       median(latitude) AS latitude, median(longitude) AS longitude
FROM (SELECT DISTINCT shelter_name_var FROM shelter_corridors WHERE shelter_name_var IS NOT NULL)
LEFT JOIN (SELECT * FROM customers WHERE is_located) USING (shelter_name_var)
GROUP BY ALL
