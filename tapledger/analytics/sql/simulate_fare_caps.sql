-- uses: customers
WITH card_days AS (
    SELECT card_number_var, tanggal, sum(fare_int) AS fares
    FROM customers WHERE tanggal IS NOT NULL AND fare_int > 0 GROUP BY ALL
), card_weeks AS (
    SELECT daily_cap, weekly_cap, tanggal - (isodow(tanggal) - 1)::INTEGER AS week_start,
           card_number_var, sum(fares) AS fares, sum(least(fares, daily_cap)) AS owed
    FROM card_days, unnest([8000, 12000, 20000]) AS d(daily_cap), unnest([40000, 60000]) AS w(weekly_cap)
    GROUP BY ALL
), payments AS (
    SELECT *, CASE WHEN card_number_var IS NULL THEN fares ELSE least(owed, weekly_cap) END AS paid
    FROM card_weeks
)
SELECT daily_cap, weekly_cap, week_start, count(card_number_var) AS cards,
       count(*) FILTER (paid < fares) AS capped_cards,
       sum(fares)::BIGINT AS total_amount, sum(paid)::BIGINT AS capped_amount
FROM payments GROUP BY ALL
