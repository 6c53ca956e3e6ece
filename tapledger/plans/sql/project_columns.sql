-- uses: union_taps
SELECT * EXCLUDE (source) FROM union_taps WHERE source = 'shelter'
