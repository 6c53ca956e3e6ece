-- uses: prepared_bus_taps
SELECT line_no, no_body_var, no_body_var_std FROM prepared_bus_taps
