SELECT location_id, postgis_rating, lat_gc AS lat, long_gc AS lon, tract_geoid, tract_geoid_true,
    CASE WHEN gc_tract_correct THEN 'correct' WHEN NOT gc_tract_correct THEN 'wrong'
         WHEN tract_geoid IS NULL THEN 'missing' ELSE 'unknown' END AS outcome
FROM build_exploration_comparison WHERE geocoder = 'postgis'
