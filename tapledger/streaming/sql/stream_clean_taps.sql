-- uses: merge_tap_deliveries
SELECT * FROM merge_tap_deliveries
