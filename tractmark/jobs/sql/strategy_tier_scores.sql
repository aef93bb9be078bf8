SELECT strategy, tier, count(*) AS n, 100 * avg((outcome = 'correct')::INT) AS pct_identified,
    100 * avg((outcome = 'wrong')::INT) AS pct_misclassified
FROM strategy_outcomes WHERE tier IS NOT NULL GROUP BY ALL
