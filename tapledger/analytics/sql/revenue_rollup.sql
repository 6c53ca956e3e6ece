-- uses: customers
SELECT grouping(month_start, source, card_type_var, free_service_boo)::INT AS rolled_up,
       month_start, source, card_type_var, free_service_boo,
       count(*) AS taps, coalesce(sum(fare_int), 0)::BIGINT AS total_amount
FROM (SELECT *, date_trunc('month', tanggal)::DATE AS month_start FROM customers)
WHERE tanggal IS NOT NULL
GROUP BY CUBE (month_start, source, card_type_var, free_service_boo)
HAVING count(*) > 0
