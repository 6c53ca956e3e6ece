-- uses: customers
WITH weeks AS (
    SELECT card_number_var, date_trunc('week', tanggal)::DATE AS week,
           min(week) OVER (PARTITION BY card_number_var) AS cohort_week
    FROM customers WHERE card_number_var IS NOT NULL AND tanggal IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT card_number_var) AS cohort_cards FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT card_number_var) AS active_cards, cohort_cards,
       active_cards / cohort_cards AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_cards
