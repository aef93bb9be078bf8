SELECT degauss_precision, error_scale, count(*) AS n,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND n > 2,
       sqrt(regr_syy(y, x) * (1 - regr_r2(y, x)) / (n - 2) / regr_sxx(y, x)), NULL) AS slope_se
FROM (SELECT *, degauss_score AS x FROM scaled_errors)
WHERE degauss_precision IN ('range', 'street') AND x IS NOT NULL GROUP BY degauss_precision, error_scale
