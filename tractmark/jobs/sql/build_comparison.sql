SELECT location_id, geocoder, result_id, * EXCLUDE (location_id, geocoder, result_id),
    lat_gc IS NULL AS failure,
    distance_m(lat_input, long_input, lat_gc, long_gc) AS gc_diff_m,
    tract_geoid = tract_geoid_true AS gc_tract_correct,
    count(*) OVER (PARTITION BY location_id, geocoder) AS result_count
FROM (FROM truth_per_geocoder LEFT JOIN candidates_with_tracts USING (location_id, geocoder))
