SELECT tract_geoid_true,
    row_number() OVER (PARTITION BY tract_geoid_true ORDER BY floor(gc_diff_m) DESC, location_id)::INT AS place,
    location_id, location_source_value, geocoder, tier, tract_geoid, floor(gc_diff_m)::BIGINT AS error_m
FROM build_best_available WHERE tier <= 5 QUALIFY place <= 3
