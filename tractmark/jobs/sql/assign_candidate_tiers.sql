WITH based AS (
    SELECT *,
        CASE WHEN postgis_rating = 0 THEN 1 WHEN degauss_precision = 'range' THEN 2
             WHEN postgis_rating <= 20 THEN 3 WHEN geocoder = 'nominatim' THEN 4
             WHEN degauss_precision = 'street' THEN 5 ELSE 999 END AS up_to_20,
        if(postgis_rating > 10, 999, up_to_20) AS up_to_10
    FROM build_comparison
)
SELECT location_id, geocoder, result_id,
    CASE WHEN result_count > 1 THEN NULL WHEN gc_tract_correct IS NULL THEN 999 ELSE up_to_20 END AS tier_main,
    if(result_count > 1, 999, up_to_20) AS tier_a,
    if(result_count > 1 OR geocoder = 'nominatim', 999, up_to_10) AS tier_a2,
    if(postgis_rating > 10, 6, up_to_10) AS tier_b
FROM based
