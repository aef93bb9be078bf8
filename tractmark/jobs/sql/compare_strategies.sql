SELECT strategy, count(*) AS n_locations, 100 * avg(calls) AS geocodes_per_100,
    100 * avg((outcome = 'correct')::INT) AS pct_identified,
    100 * avg((outcome = 'wrong')::INT) AS pct_misclassified,
    100 * avg((outcome = 'missing')::INT) AS pct_missing
FROM strategy_outcomes GROUP BY ALL
