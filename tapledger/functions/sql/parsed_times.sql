-- Every text in a time column of either feed, with the wall-clock time that it names.
SELECT text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?')
                 AND text[1:4] > '0000' AND text[12:13] < '24'
                 AND text[15:16] < '60' AND text[18:19] < '60'
            THEN TRY_CAST(text AS TIMESTAMP) END AS time
FROM (
    SELECT unnest([waktu_transaksi, insert_on_dtm]) AS text FROM bus_taps
    UNION
    SELECT unnest([waktu_transaksi, insert_on_dtm]) FROM shelter_taps
)
