WITH last_of_day AS (
    SELECT location_id, geocoder, response_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_date
    FROM answered_responses
    QUALIFY row_number() OVER (
        PARTITION BY location_id, geocoder, sent_date ORDER BY sent_at DESC, response_id DESC
    ) = 1
)
SELECT geocoder, sent_date, count(*) AS n_locations, count(lat_gc) AS n_matched,
    count(*) FILTER (tract_geoid = tract_geoid_true) AS n_correct,
    avg(distance_m(lat_input, long_input, lat_gc, long_gc)) AS mean_error_m
FROM last_of_day
JOIN truth_per_geocoder USING (location_id, geocoder)
LEFT JOIN (FROM parsed_candidates_with_tracts WHERE result_id = 1) USING (response_id, location_id, geocoder)
WHERE NOT input_qc_fail GROUP BY ALL
