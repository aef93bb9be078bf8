WITH asked AS (FROM delivery_actions WHERE action = 'geocoded')
FROM normalize_candidates ANTI JOIN asked USING (location_id)
UNION ALL BY NAME
SELECT * EXCLUDE (response_id, postcode)
FROM parse_geocoder_responses SEMI JOIN geocode_locations USING (response_id) SEMI JOIN asked USING (location_id)
