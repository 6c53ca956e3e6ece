-- uses: publish_to_database
SELECT table_name AS output_name, row_count FROM publish_to_database
UNION ALL
SELECT table_name || '.csv', row_count FROM publish_to_database WHERE table_name LIKE 'report%'
