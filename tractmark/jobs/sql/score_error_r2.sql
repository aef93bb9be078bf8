WITH pairs AS (
    SELECT degauss_score AS x, ln(nullif(gc_diff_m, 0)) AS y
    FROM build_exploration_comparison WHERE degauss_precision IN ('range', 'street')
)
SELECT count(x + y) AS n, count(*) - n AS n_skipped, if(isnan(corr(x, y)), NULL, pow(corr(x, y), 2)) AS r2 FROM pairs
