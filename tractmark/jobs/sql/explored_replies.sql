SELECT location_id, geocoder, loc_class, count(lat_gc) AS n,
    if(bool_or(gc_diff_m IS NULL), NULL, avg(gc_diff_m)) AS error_m
FROM build_exploration_comparison GROUP BY ALL
