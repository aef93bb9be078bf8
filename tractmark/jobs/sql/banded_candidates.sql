SELECT *, CASE WHEN geocoder = 'degauss' THEN 'degauss ' || degauss_precision
               WHEN postgis_rating = 0 THEN 'postgis 0' WHEN postgis_rating <= 20 THEN 'postgis 1-20'
               WHEN postgis_rating > 20 THEN 'postgis >20' ELSE geocoder END AS band
FROM build_exploration_comparison
