WITH points AS (SELECT lat_gc AS lat, long_gc AS lon FROM parse_geocoder_responses),
tracts AS (
    SELECT lat AS lat_gc, lon AS long_gc, min(geoid) AS tract_geoid
    FROM areas_holding(points, 'tract_2020') GROUP BY ALL
)
SELECT p.* EXCLUDE (postcode), tract_geoid FROM parse_geocoder_responses p LEFT JOIN tracts USING (lat_gc, long_gc)
