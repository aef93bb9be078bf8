SELECT geocoder, lat_gc, long_gc, count(DISTINCT location_id) AS n_locations,
    count(DISTINCT nullif(replace(upper(location_source_value), ' ', ''), '')) AS n_addresses,
    count(DISTINCT location_id) FILTER (degauss_precision IN ('zip', 'city')) AS n_coarse
FROM normalize_candidates JOIN locations USING (location_id)
WHERE lat_gc IS NOT NULL GROUP BY ALL HAVING n_addresses >= 2
