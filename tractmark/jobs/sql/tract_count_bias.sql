WITH homes AS (
    SELECT tract_geoid_true AS geoid, count(*) AS n, count(*) FILTER (tract_geoid = tract_geoid_true) AS kept,
        count(*) FILTER (tract_geoid IS NULL) AS missing
    FROM strategy_best_available GROUP BY ALL
), arrivals AS (SELECT tract_geoid AS geoid, count(*) AS assigned FROM strategy_best_available GROUP BY ALL)
SELECT geoid, coalesce(n, 0) AS n_true, coalesce(assigned, 0) AS n_assigned, coalesce(kept, 0) AS n_kept,
    n_true - n_kept - coalesce(missing, 0) AS n_lost, coalesce(missing, 0) AS n_missing, n_assigned - n_kept AS n_gained
FROM census_areas LEFT JOIN homes USING (geoid) LEFT JOIN arrivals USING (geoid) WHERE layer = 'tract_2020'
