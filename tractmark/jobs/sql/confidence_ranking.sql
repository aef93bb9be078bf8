SELECT band, row_number() OVER (ORDER BY median(gc_diff_m), band)::INT AS band_rank, count(*) AS n,
    min(gc_diff_m) AS min_m, avg(gc_diff_m) AS mean_m, median(gc_diff_m) AS median_m, max(gc_diff_m) AS max_m
FROM band_errors GROUP BY band
