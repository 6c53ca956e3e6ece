-- uses: split_lines, null_markers
-- One row per line and column of its feed.
WITH wanted AS (
    SELECT *, unnest(CASE feed
        WHEN 'bus_assignments' THEN ['tanggal_realisasi', 'bus_body_no', 'rute_realisasi']
        ELSE ['uuid', 'waktu_transaksi', 'card_number_var', 'card_type_var', 'balance_before_int',
              'fare_int', 'balance_after_int', 'transcode_txt', 'gate_in_boo', 'p_latitude_flo',
              'p_longitude_flo', 'status_var', 'free_service_boo', 'insert_on_dtm']
             || CASE feed WHEN 'bus_taps' THEN ['armada_id_var', 'no_body_var']
                          ELSE ['shelter_name_var', 'terminal_name_var'] END
    END) AS name
    FROM split_lines
), picked AS (
    SELECT *, list_position(names, name) AS place, fields[place] AS text FROM wanted
), nulled AS (
    SELECT *, CASE WHEN text NOT IN (FROM null_markers) THEN text END AS value FROM picked
)
SELECT line_no, feed, file_name, is_header, name, value,
       place IS NULL AS is_missing,
       NOT is_header AND (fields IS NULL OR len(fields) > len(names)) AS is_malformed,
       NOT is_header AND value IS NOT NULL AND NOT CASE
           WHEN name LIKE '%_int' THEN regexp_full_match(value, '[+-]?\d+(\.0)?')
               AND TRY_CAST(value AS DOUBLE) BETWEEN -2147483648 AND 2147483647
           WHEN name LIKE '%_boo' THEN lower(value) IN ('true', 'false')
           WHEN name LIKE '%_flo' THEN regexp_full_match(value, '[+-]?\d+(\.\d+)?')
           WHEN name = 'tanggal_realisasi' THEN regexp_full_match(value, '\d\d?/\d\d?/\d{4}')
               AND coalesce(year(try_strptime(value, '%m/%d/%Y')) > 0, false)
           ELSE true
       END AS is_unreadable
FROM nulled
