WITH pairs AS (
    SELECT a.geocoder AS geocoder_a, b.geocoder AS geocoder_b,
        a.tract_geoid = b.tract_geoid AS same, a.gc_tract_correct,
        distance_m(a.lat_gc, a.long_gc, b.lat_gc, b.long_gc) AS gap_m
    FROM build_exploration_comparison a JOIN build_exploration_comparison b USING (location_id)
    WHERE a.geocoder < b.geocoder AND a.result_count = 1 AND b.result_count = 1 AND NOT a.failure AND NOT b.failure
)
SELECT geocoder_a, geocoder_b, count(*) AS n_locations, median(gap_m) AS median_gap_m,
    count(*) FILTER (gap_m < 100) AS n_within_100m, count(*) FILTER (same) AS n_same_tract,
    count(*) FILTER (same AND gc_tract_correct) AS n_same_and_correct,
    count(*) FILTER (same AND NOT gc_tract_correct) AS n_same_and_wrong
FROM pairs GROUP BY ALL
