SELECT location_id, unnest(['postgis', 'degauss', 'nominatim']) AS geocoder,
    upper(location_source_value) AS location_source_value, latitude AS lat_input, longitude AS long_input,
    qc_fail AS input_qc_fail, loc_class, tract_geoid AS tract_geoid_true
FROM locations
JOIN state_qc_flags USING (location_id)
JOIN classify_locations USING (location_id)
JOIN assign_census_tracts USING (location_id)
WHERE source = 'reference'
