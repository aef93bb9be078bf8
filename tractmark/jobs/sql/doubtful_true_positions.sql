WITH singles AS (FROM build_comparison WHERE result_count = 1 AND gc_diff_m IS NOT NULL)
SELECT location_id, a.lat_input, a.long_input,
    max(distance_m(a.lat_gc, a.long_gc, b.lat_gc, b.long_gc)) AS spread_m, min(a.gc_diff_m) AS least_error_m
FROM singles a JOIN singles b USING (location_id)
GROUP BY ALL
HAVING count(DISTINCT a.geocoder) = 3 AND least_error_m >= 1000 AND spread_m < 100
