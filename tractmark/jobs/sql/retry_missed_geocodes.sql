SELECT *, 'stored' AS origin FROM normalize_candidates
UNION ALL BY NAME
SELECT p.* EXCLUDE (response_id, postcode), 'retry' AS origin
FROM parse_geocoder_responses p
JOIN answered_responses USING (response_id, location_id, geocoder)
JOIN missed_locations USING (location_id, geocoder)
QUALIFY rank() OVER (PARTITION BY location_id, geocoder ORDER BY sent_at, response_id) = 1
