-- uses: parsed_bodies
SELECT line_no, no_body_var, tidied FROM bus_taps LEFT JOIN parsed_bodies ON typed = no_body_var
