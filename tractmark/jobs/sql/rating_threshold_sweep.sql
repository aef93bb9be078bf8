SELECT rating_limit, use_nominatim,
    count(*) FILTER (outcome = 'correct') AS n_correct, count(*) FILTER (outcome = 'wrong') AS n_wrong,
    count(*) FILTER (outcome = 'missing') AS n_missing, count(*) FILTER (outcome = 'unknown') AS n_unknown,
    count(*) FILTER (tier = 3) AS n_tier3
FROM cascade_choices GROUP BY ALL
