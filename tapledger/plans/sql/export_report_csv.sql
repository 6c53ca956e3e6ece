-- uses: build_reports
WITH fields AS (
    SELECT *, list_transform(
        CASE report WHEN 'route' THEN [group_key, route_name] ELSE [group_key] END,
        lambda v: CASE WHEN regexp_matches(v, '[,"\r\n]')
                       THEN '"' || replace(v, '"', '""') || '"' ELSE v END
    ) AS texts
    FROM build_reports
)
SELECT report,
       1 + row_number() OVER (
           PARTITION BY report
           ORDER BY tanggal, CASE report WHEN 'fare' THEN group_key::INT END, group_key, route_name,
                    gate_in_boo
       ) AS line_pos,
       concat_ws(',', tanggal, array_to_string(texts, ','),
                 CASE WHEN gate_in_boo THEN 'True' ELSE 'False' END,
                 jumlah_pelanggan, total_amount) AS line_text
FROM fields
UNION ALL
SELECT report, 1, 'tanggal,' || names || ',gate_in_boo,jumlah_pelanggan,total_amount'
FROM (VALUES ('card_type', 'card_type_var'), ('fare', 'tarif'), ('route', 'route_code,route_name'))
     AS headers(report, names)
