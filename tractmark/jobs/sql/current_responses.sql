SELECT location_id, geocoder, response_id, sent_at FROM answered_responses
QUALIFY row_number() OVER (PARTITION BY location_id, geocoder ORDER BY sent_at DESC, response_id DESC) = 1
