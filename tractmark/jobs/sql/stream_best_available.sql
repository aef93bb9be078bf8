WITH tiered AS (
    SELECT *, CASE WHEN postgis_rating = 0 THEN 1 WHEN degauss_precision = 'range' THEN 2
                   WHEN postgis_rating <= 20 THEN 3 WHEN geocoder = 'nominatim' THEN 4
                   WHEN degauss_precision = 'street' THEN 5 END AS tier
    FROM current_candidates QUALIFY count(*) OVER (PARTITION BY response_id) = 1
), best AS (
    FROM tiered WHERE tier IS NOT NULL AND tract_geoid IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location_id ORDER BY tier) = 1
)
SELECT location_id, n_geocoders, tier, geocoder, lat_gc AS lat, long_gc AS lon, tract_geoid
FROM (SELECT location_id, count(*)::INT AS n_geocoders FROM current_responses GROUP BY ALL)
LEFT JOIN best USING (location_id)
