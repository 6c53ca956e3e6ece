WITH per_table AS (
    SELECT source, uuid, count(*) AS copies,
           count(DISTINCT (waktu_transaksi, card_type_var, fare_int, gate_in_boo, status_var)) AS contents,
           arg_min(coalesce(upper(status_var) = 'S', false), line_no) AS first_is_customer,
           bool_or(coalesce(upper(status_var) = 'S', false)) AS any_is_customer
    FROM (SELECT 'bus' AS source, * FROM bus_taps
          UNION ALL BY NAME SELECT 'shelter' AS source, * FROM shelter_taps)
    WHERE uuid IS NOT NULL GROUP BY ALL
)
SELECT uuid, coalesce(max(copies) FILTER (source = 'bus'), 0) AS bus_rows,
       coalesce(max(copies) FILTER (source = 'shelter'), 0) AS shelter_rows,
       max(contents) > 1 AS conflicting,
       bool_or(any_is_customer AND NOT first_is_customer) AS hides_customer,
       count(*) FILTER (first_is_customer) = 2 AS counted_twice
FROM per_table GROUP BY uuid HAVING sum(copies) > 1
