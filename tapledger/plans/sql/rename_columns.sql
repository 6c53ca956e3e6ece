-- uses: union_taps
SELECT * RENAME (fare_int AS tarif) FROM union_taps
