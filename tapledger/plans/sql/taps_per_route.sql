-- uses: routed_by_standard_body
SELECT DISTINCT * EXCLUDE (route_name) FROM routed_by_standard_body
