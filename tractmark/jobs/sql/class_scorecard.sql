SELECT geocoder, loc_class, count(*) AS n, 100 * count(lat_gc) / n AS pct_matched,
    if(geocoder = 'degauss', 100 * count(*) FILTER (degauss_precision IN ('range', 'street')) / n, NULL)
        AS pct_acceptable,
    avg(postgis_rating) AS mean_rating, median(gc_diff_m) AS median_error_m,
    100 * avg(gc_tract_correct::INT) AS pct_concordant
FROM build_comparison WHERE result_count = 1 AND NOT input_qc_fail GROUP BY geocoder, loc_class
