WITH locations AS (SELECT * EXCLUDE (change) FROM upsert_locations),
    normalize_candidates AS (FROM candidates_after_deliveries)
FROM recomputed(build_comparison, normalize_candidates) JOIN delivery_actions USING (location_id)
