-- uses: delivered_taps
SELECT source, line_no, tap_time AS waktu_transaksi, insert_on_dtm FROM delivered_taps
