SELECT strategy, asked AS geocoder,
    count(*) FILTER (asked = 'postgis' OR asked = 'degauss' AND tier IS DISTINCT FROM 1
        OR asked = 'nominatim' AND strategy = 'Best Available' AND coalesce(tier, 0) NOT IN (1, 2, 3)) AS n_calls,
    count(*) FILTER (o.geocoder = asked) AS n_chosen,
    100 * n_calls / count(*) AS calls_per_100
FROM (SELECT *, unnest(['postgis', 'degauss', 'nominatim']) AS asked FROM strategy_outcomes) o
WHERE strategy LIKE 'Best Available%' GROUP BY strategy, asked
