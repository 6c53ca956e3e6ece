-- uses: listed_flows
WITH RECURSIVE entries AS (
    SELECT site AS origin, count(*) AS entering FROM customers
    WHERE source = 'shelter' AND gate_in_boo AND site IN (SELECT origin FROM listed_flows) GROUP BY site
), exits AS (
    SELECT site AS destination,
           count(*) / sum(count(*)) OVER () * (SELECT sum(entering) FROM entries) AS leaving
    FROM customers
    WHERE source = 'shelter' AND NOT gate_in_boo AND site IN (SELECT destination FROM listed_flows)
    GROUP BY site
), scaled AS (
    SELECT 0 AS step, origin, destination, trips, entering, leaving, trips::DOUBLE AS value
    FROM listed_flows JOIN entries USING (origin) JOIN exits USING (destination)
    UNION ALL
    SELECT step + 1, origin, destination, trips, entering, leaving,
           value * CASE WHEN step % 2 = 0 THEN entering / sum(value) OVER (PARTITION BY origin)
                        ELSE leaving / sum(value) OVER (PARTITION BY destination) END
    FROM scaled WHERE step < 40
)
SELECT origin, destination, trips AS observed_trips, value AS estimated_trips
FROM scaled WHERE step = 40
