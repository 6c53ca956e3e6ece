-- uses: report_card_type
SELECT * FROM report_card_type
