-- uses: clean_bus_taps
SELECT * FROM clean_bus_taps
