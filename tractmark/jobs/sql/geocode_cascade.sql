WITH offers AS (
    SELECT response_id, lat_gc AS lat, long_gc AS lon, tract_geoid,
        CASE WHEN postgis_rating = 0 THEN 1 WHEN degauss_precision = 'range' THEN 2
             WHEN postgis_rating <= 20 THEN 3 WHEN geocoder = 'nominatim' THEN 4
             WHEN degauss_precision = 'street' THEN 5 END AS tier
    FROM parsed_candidates_with_tracts
    QUALIFY count(*) OVER (PARTITION BY response_id) = 1 AND tract_geoid IS NOT NULL
), all_three AS (FROM geocode_locations LEFT JOIN offers USING (response_id)),
effort AS (
    SELECT location_id, max(tries) FILTER (geocoder = 'postgis') AS postgis_tries,
        if(min(tier) = 1, 0, max(tries) FILTER (geocoder = 'degauss')) AS degauss_tries,
        if(min(tier) <= 3, 0, max(tries) FILTER (geocoder = 'nominatim')) AS nominatim_tries
    FROM all_three GROUP BY location_id
), best AS (
    FROM all_three WHERE tier IS NOT NULL QUALIFY rank() OVER (PARTITION BY location_id ORDER BY tier) = 1
)
SELECT effort.*, tier, geocoder, lat, lon, tract_geoid FROM effort LEFT JOIN best USING (location_id)
