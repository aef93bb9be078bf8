SELECT coalesce(b.tier::VARCHAR, 'total') AS tier, count(*) AS n, median(gc_diff_m) AS median_error_m,
    100 * count(*) FILTER (gc_tract_correct) / nullif(n, 0) AS pct_correct
FROM build_best_available b GROUP BY ROLLUP (b.tier)
