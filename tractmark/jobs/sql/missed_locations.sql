SELECT *, count(*) OVER (PARTITION BY location_id)::INT AS n_geocoders_missed
FROM (
    SELECT location_id, unnest(['postgis', 'degauss', 'nominatim']) AS geocoder, location_source_value FROM locations
) ANTI JOIN normalize_candidates USING (location_id, geocoder)
