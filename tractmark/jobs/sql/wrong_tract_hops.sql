WITH RECURSIVE corners AS (
    SELECT DISTINCT geoid, unnest(flatten(flatten(geometry))) AS corner FROM census_areas WHERE layer = 'tract_2020'
), neighbours AS (
    SELECT DISTINCT a.geoid AS here, b.geoid AS there FROM corners a JOIN corners b USING (corner)
), walks AS (
    SELECT DISTINCT tract_geoid_true, tract_geoid_true AS tract_geoid, 0 AS steps FROM reference_points
    UNION SELECT tract_geoid_true, there, steps + 1 FROM walks JOIN neighbours ON here = tract_geoid WHERE steps < 5
), shortest AS (SELECT tract_geoid_true, tract_geoid, min(steps) AS steps FROM walks GROUP BY ALL)
SELECT geocoder, coalesce(steps, 6) AS hops, count(*) AS n_candidates,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY geocoder) AS pct
FROM build_exploration_comparison LEFT JOIN shortest USING (tract_geoid_true, tract_geoid)
WHERE gc_tract_correct IS NOT NULL GROUP BY geocoder, hops
