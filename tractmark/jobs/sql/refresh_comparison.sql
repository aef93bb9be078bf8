WITH merged AS (
    FROM candidates_with_tracts ANTI JOIN current_responses USING (location_id, geocoder)
    UNION ALL BY NAME SELECT * EXCLUDE (response_id) FROM current_candidates
)
SELECT location_id, geocoder, result_id, * EXCLUDE (location_id, geocoder, result_id, response_id, sent_at),
    lat_gc IS NULL AS failure,
    distance_m(lat_input, long_input, lat_gc, long_gc) AS gc_diff_m,
    tract_geoid = tract_geoid_true AS gc_tract_correct,
    count(*) OVER (PARTITION BY location_id, geocoder) AS result_count,
    response_id IS NOT NULL AS refreshed
FROM (
    FROM truth_per_geocoder
    LEFT JOIN merged USING (location_id, geocoder) LEFT JOIN current_responses USING (location_id, geocoder)
)
