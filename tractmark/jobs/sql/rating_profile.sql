SELECT count(*) AS n, min(r) AS min_rating, quantile_cont(r, 0.25) AS q25, avg(r) AS mean_rating,
    quantile_cont(r, 0.5) AS median_rating, quantile_cont(r, 0.75) AS q75, max(r) AS max_rating,
    n - count(r) AS n_missing, 100 * n_missing / nullif(n, 0) AS pct_missing, count(*) FILTER (r > 100) AS n_above_100
FROM (SELECT postgis_rating AS r FROM build_comparison WHERE geocoder = 'postgis')
