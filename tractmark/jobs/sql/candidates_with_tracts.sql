SELECT c.*, tract_geoid
FROM normalize_candidates c
JOIN assign_census_tracts t ON t.source = c.geocoder AND t.location_id = c.location_id AND t.result_id = c.result_id
