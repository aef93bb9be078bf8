WITH wanted AS (
    SELECT location_id, unnest((SELECT list(DISTINCT layer) FROM census_areas)) AS layer FROM locations
)
SELECT location_id, layer, geoid, count(geoid) OVER (PARTITION BY location_id, layer)::INT AS n_matches
FROM wanted LEFT JOIN location_areas USING (location_id, layer)
