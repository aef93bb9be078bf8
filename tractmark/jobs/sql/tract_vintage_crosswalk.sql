WITH olds AS (
    SELECT location_id, min(geoid) AS geoid10 FROM location_areas WHERE layer = 'tract_2010' GROUP BY ALL
)
SELECT geoid10 AS geoid_2010, tract_geoid_true AS geoid_2020, ruca, count(*) AS n_locations,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY geoid10) AS pct_of_2010,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY tract_geoid_true) AS pct_of_2020
FROM reference_points JOIN olds USING (location_id) LEFT JOIN ruca_codes USING (geoid10)
WHERE tract_geoid_true IS NOT NULL GROUP BY geoid10, tract_geoid_true, ruca
