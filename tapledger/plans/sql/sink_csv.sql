-- uses: report_fare
SELECT * FROM report_fare
