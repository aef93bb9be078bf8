WITH cascade AS (
    SELECT count(*) AS n, count(tier) AS resolved, count(*) FILTER (tier = 1) AS first_tier,
        count(*) FILTER (outcome = 'correct') AS n_right, count(*) FILTER (outcome = 'wrong') AS n_wrong,
        (SELECT count(e.tract_geoid) FROM build_exploration_comparison e
         JOIN strategy_two_geocoders USING (location_id) WHERE tier IS NULL) AS rejected
    FROM strategy_two_geocoders
), pointless AS (SELECT strategy, 100 * avg((lat IS NULL)::INT) AS pct FROM strategy_outcomes GROUP BY ALL)
SELECT s.* REPLACE (if(strategy = 'PostGIS Only', 0, pct) AS pct_missing)
FROM compare_strategies s JOIN pointless USING (strategy) WHERE strategy != 'Best Available (No Nominatim)'
UNION ALL
SELECT 'Best Available (No Nominatim)', n, 100 * (2 * (resolved + rejected) - first_tier) / n,
    100 * n_right / n, 100 * (n_wrong + rejected) / n, 100 - 100 * (resolved + rejected) / n
FROM cascade
