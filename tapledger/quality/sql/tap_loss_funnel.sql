-- uses: delivered_taps
SELECT source,
       CASE WHEN NOT is_first THEN 'duplicate'
            WHEN NOT is_pelanggan THEN 'not_customer'
            WHEN tap_time IS NULL THEN 'bad_time'
            WHEN gate_in_boo IS NULL THEN 'null_gate'
            WHEN card_type_var IS NULL THEN 'null_card_type'
            WHEN fare_int IS NULL THEN 'null_fare'
            WHEN uuid IS NULL THEN 'null_uuid'
            ELSE 'reported' END AS outcome,
       count(*) AS row_count, coalesce(sum(fare_int), 0)::BIGINT AS total_amount
FROM delivered_taps GROUP BY ALL
