-- uses: delivered_taps
SELECT source, line_no, uuid, status_var, is_pelanggan FROM delivered_taps
