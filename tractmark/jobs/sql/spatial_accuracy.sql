SELECT geocoder, multiplicity, count(*) AS n_locations, count(error_m) AS n_measured, min(error_m) AS min_m,
    quantile_cont(error_m, 0.25) AS q25_m, avg(error_m) AS mean_m, median(error_m) AS median_m,
    quantile_cont(error_m, 0.75) AS q75_m, max(error_m) AS max_m
FROM reply_errors GROUP BY ALL
