-- uses: prepared_bus_taps
SELECT * FROM prepared_bus_taps
