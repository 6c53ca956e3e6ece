-- uses: delivered_taps
SELECT source, line_no, tap_time, tanggal FROM delivered_taps
