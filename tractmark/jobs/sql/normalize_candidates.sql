WITH stacked AS (
    SELECT location_id, 'postgis' AS geocoder, result_id, lat, long AS lon, rating FROM postgis_gc
    UNION ALL BY NAME
    SELECT location_id, 'degauss' AS geocoder, result_id, lat, lon, "precision", score FROM degauss_gc
    UNION ALL BY NAME
    SELECT location_id, 'nominatim' AS geocoder, result_id,
        if(regexp_full_match(lat, ' *[-+.eE0-9]+ *'), try_cast(lat AS DOUBLE), NULL) AS lat,
        if(regexp_full_match(lon, ' *[-+.eE0-9]+ *'), try_cast(lon AS DOUBLE), NULL) AS lon
    FROM nominatim_gc
)
SELECT location_id, geocoder, result_id,
    if(abs(lat) <= 90 AND abs(lon) <= 180, lat, NULL) AS lat_gc,
    if(abs(lat) <= 90 AND abs(lon) <= 180, lon, NULL) AS long_gc,
    rating AS postgis_rating,
    "precision" AS degauss_precision,
    if(isnan(score), NULL, score) AS degauss_score
FROM stacked
