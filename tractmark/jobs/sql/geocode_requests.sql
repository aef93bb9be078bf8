WITH requests AS (
    SELECT location_id, 'postgis' AS geocoder, concat('latlong', '?q=' || url_encode(location_source_value)) AS request
    FROM locations
    UNION ALL
    SELECT location_id, 'degauss', concat('degausslatlong', '?q=' || url_encode(location_source_value)) FROM locations
    UNION ALL
    SELECT location_id, 'nominatim', 'search?' || concat_ws('&',
        'street=' || url_encode(address_1), 'city=' || url_encode(city), 'state=' || url_encode(state),
        'country=United%20States', 'postalcode=' || url_encode(zip), 'addressdetails=1', 'format=json')
    FROM locations
)
SELECT *, min(location_id) OVER (PARTITION BY geocoder, request) AS first_location_id FROM requests
