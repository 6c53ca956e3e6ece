-- uses: build_reports
WITH sums AS (
    SELECT tanggal, gate_in_boo,
           coalesce(sum(jumlah_pelanggan) FILTER (report = 'card_type'), 0)::BIGINT AS card_type_taps,
           coalesce(sum(jumlah_pelanggan) FILTER (report = 'fare'), 0)::BIGINT AS fare_taps,
           coalesce(sum(jumlah_pelanggan) FILTER (report = 'route'), 0)::BIGINT AS route_taps,
           coalesce(sum(total_amount) FILTER (report = 'card_type'), 0)::BIGINT AS card_type_amount,
           coalesce(sum(total_amount) FILTER (report = 'fare'), 0)::BIGINT AS fare_amount,
           coalesce(sum(total_amount) FILTER (report = 'route'), 0)::BIGINT AS route_amount
    FROM build_reports GROUP BY ALL
)
SELECT *, [card_type_taps, card_type_amount] = [route_taps, route_amount]
          AND [fare_taps, fare_amount] = [route_taps, route_amount] AS agrees
FROM sums
