SELECT 'Best Available' AS strategy, * FROM strategy_best_available
UNION ALL BY NAME
SELECT 'Best Available (No Nominatim)' AS strategy, if(tier = 1, 1, 2) AS calls, * FROM strategy_two_geocoders
UNION ALL BY NAME SELECT 'All Acceptable' AS strategy, 3 AS calls, * FROM strategy_centroid_all
UNION ALL BY NAME SELECT 'All Acceptable Singletons' AS strategy, 3 AS calls, * FROM strategy_centroid_singletons
UNION ALL BY NAME SELECT 'PostGIS Only' AS strategy, 1 AS calls, * FROM strategy_postgis_only
UNION ALL BY NAME SELECT 'Degauss Only' AS strategy, 1 AS calls, * FROM strategy_degauss_only
