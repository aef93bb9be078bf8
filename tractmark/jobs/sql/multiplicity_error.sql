SELECT multiplicity, count(*) AS n_candidates, count(DISTINCT location_id) AS n_locations,
    min(gc_diff_m) AS min_m, avg(gc_diff_m) AS mean_m, median(gc_diff_m) AS median_m, max(gc_diff_m) AS max_m
FROM nominatim_errors GROUP BY ALL
