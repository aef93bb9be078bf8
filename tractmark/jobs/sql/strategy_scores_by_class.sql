SELECT strategy, loc_class, count(*) AS n_locations,
    100 * avg((outcome = 'correct')::INT) AS pct_identified,
    100 * avg((outcome = 'wrong')::INT) AS pct_misclassified,
    100 * avg((outcome = 'missing')::INT) AS pct_missing,
    rank() OVER (PARTITION BY loc_class ORDER BY count(*) FILTER (outcome = 'correct') DESC)::INT AS rank_in_class
FROM strategy_outcomes JOIN classify_locations USING (location_id) GROUP BY strategy, loc_class
