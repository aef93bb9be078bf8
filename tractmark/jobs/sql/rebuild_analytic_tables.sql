WITH all_rows AS (
    SELECT 'loc_class' AS table_name, location_id FROM classify_locations
    UNION ALL SELECT source || '_census', location_id FROM assign_census_tracts
    UNION ALL SELECT 'comparison', location_id FROM build_comparison
    UNION ALL SELECT 'best_available', location_id FROM build_best_available
    UNION ALL SELECT 'centroid', location_id FROM build_centroid_table
)
SELECT table_name, count(*) AS n_rows, count(DISTINCT location_id) AS n_locations FROM all_rows GROUP BY ALL
