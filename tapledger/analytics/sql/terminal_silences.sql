-- uses: clean_shelter_taps
WITH taken AS (
    SELECT shelter_name_var, terminal_name_var, waktu_transaksi AS tap_time FROM clean_shelter_taps
    WHERE shelter_name_var IS NOT NULL AND terminal_name_var IS NOT NULL AND tap_time IS NOT NULL
), pauses AS (
    SELECT shelter_name_var, terminal_name_var,
           lag(tap_time) OVER (PARTITION BY shelter_name_var, terminal_name_var, tap_time::DATE
                               ORDER BY tap_time) AS silent_from,
           tap_time AS silent_until
    FROM taken QUALIFY silent_until >= silent_from + INTERVAL 2 HOURS
)
SELECT p.*, count(*) AS other_taps
FROM pauses p
JOIN taken t ON t.shelter_name_var = p.shelter_name_var
            AND tap_time > silent_from AND tap_time < silent_until
GROUP BY ALL
