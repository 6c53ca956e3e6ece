-- uses: delivered_taps
SELECT * FROM delivered_taps WHERE is_first
