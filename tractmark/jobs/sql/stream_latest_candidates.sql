SELECT location_id, geocoder, result_id, response_id, sent_at,
    lat_gc, long_gc, postgis_rating, degauss_precision, degauss_score
FROM current_responses JOIN parse_geocoder_responses USING (response_id, location_id, geocoder)
