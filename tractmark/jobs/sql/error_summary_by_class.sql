SELECT geocoder, loc_class, count(*) AS n_locations,
    min(error_m) AS min_m, avg(error_m) AS mean_m, median(error_m) AS median_m, max(error_m) AS max_m,
    count(*) FILTER (n = 1) AS n_single, count(*) FILTER (n > 1) AS n_multiple, count(*) FILTER (n = 0) AS n_none,
    100 * n_single / n_locations AS pct_single, 100 * n_multiple / n_locations AS pct_multiple,
    100 * n_none / n_locations AS pct_none
FROM explored_replies GROUP BY geocoder, loc_class
