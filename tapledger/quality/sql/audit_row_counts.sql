-- uses: audit_duplicates, report_card_type, report_fare, report_route
SELECT * FROM audit_duplicates
UNION ALL SELECT 'bus_assignments', count(*), NULL, NULL FROM bus_assignments
UNION ALL SELECT 'shelter_corridors', count(*), NULL, NULL FROM shelter_corridors
UNION ALL SELECT 'routes', count(*), NULL, NULL FROM routes
UNION ALL SELECT 'report_card_type', NULL, NULL, count(*) FROM report_card_type
UNION ALL SELECT 'report_fare', NULL, NULL, count(*) FROM report_fare
UNION ALL SELECT 'report_route', NULL, NULL, count(*) FROM report_route
