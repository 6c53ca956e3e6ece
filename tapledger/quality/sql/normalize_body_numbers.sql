-- uses: parsed_bodies
SELECT typed AS body_raw, letters, digits, standard AS body_std,
       (SELECT count(*) FROM bus_taps WHERE no_body_var = typed) AS tap_rows,
       (SELECT count(*) FROM bus_assignments WHERE bus_body_no = typed) AS assignment_rows
FROM parsed_bodies WHERE typed IS NOT NULL
