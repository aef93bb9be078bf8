WITH listed AS (
    SELECT *, CASE json_type(try_cast(body AS JSON))
        WHEN 'OBJECT' THEN [body::JSON] WHEN 'ARRAY' THEN json_extract(body, '$[*]') END AS results
    FROM answered_responses WHERE json_valid(body)
), items AS (
    SELECT response_id, generate_subscripts(results, 1)::INT AS result_id, location_id, geocoder,
        unnest(results) AS item
    FROM listed WHERE list_bool_and(list_transform(results, lambda item: json_type(item) = 'OBJECT'))
), placed AS (
    SELECT *, try_cast(item ->> 'lat' AS DOUBLE) AS lat,
        try_cast(item ->> if(geocoder = 'postgis', 'long', 'lon') AS DOUBLE) AS lon
    FROM items
)
SELECT response_id, result_id, location_id, geocoder,
    if(abs(lat) <= 90 AND abs(lon) <= 180, lat, NULL) AS lat_gc,
    if(abs(lat) <= 90 AND abs(lon) <= 180, lon, NULL) AS long_gc,
    if(geocoder = 'postgis', try_cast(item ->> 'rating' AS INT), NULL) AS postgis_rating,
    if(geocoder = 'degauss', item ->> 'precision', NULL) AS degauss_precision,
    if(geocoder = 'degauss', try_cast(item ->> 'score' AS DOUBLE), NULL) AS degauss_score,
    if(geocoder = 'nominatim', item ->> '$.address.postcode', NULL) AS postcode
FROM placed
