-- uses: clean_bus_taps
WITH RECURSIVE links AS (
    SELECT armada_id_var AS fleet_id, code AS body, count(*) AS sightings
    FROM clean_bus_taps JOIN parsed_bodies ON typed = no_body_var
    WHERE armada_id_var IS NOT NULL AND code IS NOT NULL GROUP BY ALL
), reached(body, other) AS (
    SELECT body, body FROM links
    UNION
    SELECT r.body, b.body
    FROM reached r JOIN links a ON a.body = r.other JOIN links b ON b.fleet_id = a.fleet_id
)
SELECT r.body AS no_body_var_std, min(other) AS group_id, count(DISTINCT other) AS group_bodies,
       count(DISTINCT fleet_id) AS group_fleet_ids, (sum(sightings) FILTER (other = r.body))::BIGINT AS taps
FROM reached r JOIN links ON links.body = other GROUP BY r.body
