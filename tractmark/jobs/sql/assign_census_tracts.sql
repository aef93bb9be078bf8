SELECT 'reference' AS source, location_id, 0 AS result_id, min(geoid) FILTER (layer = 'tract_2020') AS tract_geoid
FROM locations LEFT JOIN location_areas USING (location_id) GROUP BY location_id
UNION ALL
SELECT geocoder, location_id, result_id, min(geoid) FILTER (layer = 'tract_2020')
FROM normalize_candidates LEFT JOIN candidate_areas USING (location_id, geocoder, result_id) GROUP BY ALL
