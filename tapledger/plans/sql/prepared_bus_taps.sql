-- uses: parsed_times, parsed_bodies
SELECT t.* REPLACE (tapped.time AS waktu_transaksi, inserted.time AS insert_on_dtm),
       coalesce(upper(status_var) = 'S', false) AS is_pelanggan,
       standard AS no_body_var_std
FROM bus_taps t
LEFT JOIN parsed_times tapped ON tapped.text = t.waktu_transaksi
LEFT JOIN parsed_times inserted ON inserted.text = t.insert_on_dtm
LEFT JOIN parsed_bodies ON typed = no_body_var
