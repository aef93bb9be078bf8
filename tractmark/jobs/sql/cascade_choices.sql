-- Each trusted location's best single result, for every rating limit, with and without Nominatim.
WITH settings AS (
    SELECT *, unnest([true, false]) AS use_nominatim
    FROM (SELECT location_id, tract_geoid_true, unnest(range(0, 101, 5))::INT AS rating_limit FROM reference_points)
), best AS (
    SELECT location_id, rating_limit, use_nominatim,
        CASE WHEN postgis_rating = 0 THEN 1 WHEN degauss_precision = 'range' THEN 2
             WHEN postgis_rating <= rating_limit THEN 3 WHEN geocoder = 'nominatim' AND use_nominatim THEN 4
             WHEN degauss_precision = 'street' THEN 5 END AS tier,
        geocoder, lat_gc AS lat, long_gc AS lon, tract_geoid
    FROM settings JOIN build_exploration_comparison USING (location_id)
    WHERE result_count = 1 AND tract_geoid IS NOT NULL AND tier IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location_id, rating_limit, use_nominatim ORDER BY tier) = 1
)
SELECT rating_limit, use_nominatim, location_id, tier, geocoder, lat, lon, tract_geoid, tract_geoid_true,
    CASE WHEN tract_geoid = tract_geoid_true THEN 'correct' WHEN tract_geoid != tract_geoid_true THEN 'wrong'
         WHEN tract_geoid IS NULL THEN 'missing' ELSE 'unknown' END AS outcome
FROM settings LEFT JOIN best USING (location_id, rating_limit, use_nominatim)
