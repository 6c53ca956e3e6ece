-- uses: pair_trips
SELECT * FROM pair_trips
