SELECT location_id, geocoder, result_id, count(*) AS n_tracts, min(geoid) AS first_geoid, max(geoid) AS last_geoid
FROM candidate_areas WHERE layer = 'tract_2020' GROUP BY ALL HAVING count(*) > 1
