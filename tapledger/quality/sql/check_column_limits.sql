-- uses: transactions
SELECT source, line_no, column_name, length(value)::INT AS value_length,
       CASE WHEN column_name IN ('uuid', 'shelter_name_var', 'terminal_name_var') THEN 100
            WHEN column_name IN ('status_var', 'no_body_var_std') THEN 10 ELSE 50 END AS max_length
FROM transactions UNPIVOT (value FOR column_name IN (
    uuid, shelter_name_var, terminal_name_var, armada_id_var, no_body_var, card_number_var,
    card_type_var, transcode_txt, status_var, no_body_var_std
))
WHERE value_length > max_length
