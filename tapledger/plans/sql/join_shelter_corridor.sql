-- uses: cast_key_to_string
SELECT * EXCLUDE (route_code_shelter) FROM cast_key_to_string
