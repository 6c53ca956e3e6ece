-- uses: cast_key_to_string
SELECT * EXCLUDE (corridor_code)
FROM cast_key_to_string LEFT JOIN routes ON route_code IS NOT DISTINCT FROM route_code_shelter
