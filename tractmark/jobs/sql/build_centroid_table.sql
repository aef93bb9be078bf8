-- One geocode per location reaches these tiers, so its centroid is that geocode.
SELECT location_id, tract_geoid_true, 1::BIGINT AS n_pts, [tier] AS tiers, 0::DOUBLE AS spread_m,
    lat_gc AS lat, long_gc AS lon, tract_geoid, gc_tract_correct
FROM build_best_available WHERE tier <= 4
