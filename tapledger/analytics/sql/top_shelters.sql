-- uses: customers
SELECT tanggal, row_number() OVER (PARTITION BY tanggal ORDER BY count(*) DESC, site)::INT AS day_rank,
       site AS shelter_name_var, count(*) AS boardings,
       coalesce(sum(fare_int), 0)::BIGINT AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY tanggal) AS day_share
FROM customers WHERE source = 'shelter' AND gate_in_boo AND tanggal IS NOT NULL AND site IS NOT NULL
GROUP BY tanggal, site QUALIFY day_rank <= 10
