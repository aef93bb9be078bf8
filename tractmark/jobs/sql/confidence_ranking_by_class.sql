SELECT loc_class, band, row_number() OVER (PARTITION BY loc_class ORDER BY median(gc_diff_m), band)::INT AS band_rank,
    count(*) AS n, avg(gc_diff_m) AS mean_m, median(gc_diff_m) AS median_m
FROM band_errors GROUP BY loc_class, band
