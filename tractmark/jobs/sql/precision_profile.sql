WITH kinds AS (
    SELECT DISTINCT location_id, degauss_precision AS kind, degauss_score AS score
    FROM build_comparison WHERE geocoder = 'degauss'
)
SELECT coalesce(kind, 'Missing') AS degauss_precision, count(*) AS n, 100 * count(*) / sum(count(*)) OVER () AS pct,
    if(count(score) = n, min(score), NULL) AS min_score, if(count(score) = n, avg(score), NULL) AS mean_score,
    if(count(score) = n, median(score), NULL) AS median_score, if(count(score) = n, max(score), NULL) AS max_score
FROM kinds GROUP BY 1
