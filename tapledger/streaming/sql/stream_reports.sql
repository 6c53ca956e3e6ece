-- uses: build_reports
SELECT * FROM build_reports
