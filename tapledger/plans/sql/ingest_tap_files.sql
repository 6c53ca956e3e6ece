-- uses: line_values
WITH accepted AS (
    SELECT line_no, feed, file_name, map_from_entries(list((name, value))) AS v
    FROM line_values
    WHERE feed != 'bus_assignments' AND NOT is_header
    GROUP BY ALL
    HAVING NOT bool_or(is_missing OR is_malformed OR is_unreadable)
)
SELECT line_no, feed, file_name, v['uuid'] AS uuid, v['waktu_transaksi'] AS waktu_transaksi,
       v['shelter_name_var'] AS shelter_name_var, v['terminal_name_var'] AS terminal_name_var,
       v['armada_id_var'] AS armada_id_var, v['no_body_var'] AS no_body_var,
       v['card_number_var'] AS card_number_var, v['card_type_var'] AS card_type_var,
       v['balance_before_int']::INT AS balance_before_int, v['fare_int']::INT AS fare_int,
       v['balance_after_int']::INT AS balance_after_int, v['transcode_txt'] AS transcode_txt,
       v['gate_in_boo']::BOOLEAN AS gate_in_boo, v['p_latitude_flo']::DOUBLE AS p_latitude_flo,
       v['p_longitude_flo']::DOUBLE AS p_longitude_flo, v['status_var'] AS status_var,
       v['free_service_boo']::BOOLEAN AS free_service_boo, v['insert_on_dtm'] AS insert_on_dtm
FROM accepted
