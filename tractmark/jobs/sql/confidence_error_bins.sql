SELECT if(geocoder = 'postgis', geocoder, 'degauss ' || degauss_precision) AS panel,
    floor(if(geocoder = 'postgis', postgis_rating / 5, degauss_score * 10))::INT AS confidence_bin,
    if(gc_diff_m < 1, -1, floor(4 * log10(greatest(gc_diff_m, 1))))::INT AS error_bin,
    count(*) AS n
FROM build_exploration_comparison
WHERE gc_diff_m IS NOT NULL AND confidence_bin IS NOT NULL AND panel IN ('postgis', 'degauss range', 'degauss street')
GROUP BY ALL
