-- uses: transactions
WITH devices AS (
    SELECT date_trunc('week', tanggal)::DATE AS week_start, source, site, terminal_name_var,
           count(*) AS taps, count(*) FILTER (NOT is_pelanggan) AS failed_taps
    FROM transactions WHERE tanggal IS NOT NULL GROUP BY ALL
)
SELECT *, failed_taps / taps AS failure_rate,
       sum(failed_taps) OVER feed / sum(taps) OVER feed AS source_rate
FROM devices WINDOW feed AS (PARTITION BY week_start, source)
