WITH singles AS (
    SELECT *, CASE WHEN postgis_rating = 0 THEN 1 WHEN degauss_precision = 'range' THEN 2
                   WHEN postgis_rating <= 20 THEN 3 WHEN geocoder = 'nominatim' THEN 4
                   WHEN degauss_precision = 'street' THEN 5 END AS tier
    FROM candidates_with_tracts QUALIFY count(*) OVER (PARTITION BY location_id, geocoder) = 1
), best AS (
    FROM singles WHERE tier IS NOT NULL AND tract_geoid IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location_id ORDER BY tier) = 1
), found AS (
    SELECT location_id, geocoder, min(geoid) FILTER (layer = 'tract_2010') AS geoid10,
        if(bool_or(layer = 'tribal'), 'tribal', 'nontribal') AS tribal
    FROM candidate_areas GROUP BY ALL
)
SELECT location_id, tier, geocoder, lat_gc AS lat, long_gc AS lon, tract_geoid, ruca, tribal,
    CASE WHEN tier IS NULL THEN NULL WHEN code IS NULL THEN 'territory'
         WHEN tribal = 'tribal' THEN 'tribal' ELSE ruca_urban || ' nontribal' END AS loc_class
FROM locations LEFT JOIN best USING (location_id) LEFT JOIN found USING (location_id, geocoder)
LEFT JOIN ruca_codes USING (geoid10) LEFT JOIN state_codes ON code = state_abbr
