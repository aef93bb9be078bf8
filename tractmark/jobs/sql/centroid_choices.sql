-- Each trusted location's centroid under the three rules that take one.
WITH offered AS (
    SELECT location_id, lat_gc, long_gc, unnest([
        if(postgis_rating <= 10 OR degauss_precision = 'range' OR geocoder = 'nominatim', 'all', NULL),
        if((postgis_rating <= 20 OR degauss_precision = 'range' OR geocoder = 'nominatim')
           AND result_count = 1, 'singletons', NULL),
        if(geocoder = 'degauss', 'degauss', NULL)
    ]) AS rule
    FROM build_exploration_comparison WHERE NOT failure
), spreads AS (
    SELECT location_id, rule, max(distance_m(a.lat_gc, a.long_gc, b.lat_gc, b.long_gc)) AS spread_m
    FROM offered a JOIN offered b USING (location_id, rule) GROUP BY ALL
), sums AS (
    SELECT location_id, rule, count(*) AS n, min(lat_gc) AS only_lat, min(long_gc) AS only_lon,
        sum(cos(radians(lat_gc)) * cos(radians(long_gc))) AS x,
        sum(cos(radians(lat_gc)) * sin(radians(long_gc))) AS y,
        sum(sin(radians(lat_gc))) AS z
    FROM offered GROUP BY ALL
), centres AS (
    SELECT location_id, rule,
        if(spread_m = 0, only_lat, degrees(atan2(z, sqrt(x * x + y * y)))) AS lat,
        if(spread_m = 0, only_lon, degrees(atan2(y, x))) AS lon
    FROM sums JOIN spreads USING (location_id, rule) WHERE rule != 'degauss' OR spread_m < 100
), tracts AS (SELECT lat, lon, min(geoid) AS tract_geoid FROM areas_holding(centres, 'tract_2020') GROUP BY ALL)
SELECT rule, location_id, coalesce(n, 0) AS n_pts, spread_m, lat, lon, tract_geoid, tract_geoid_true,
    CASE WHEN tract_geoid = tract_geoid_true THEN 'correct' WHEN tract_geoid != tract_geoid_true THEN 'wrong'
         WHEN tract_geoid IS NULL THEN 'missing' ELSE 'unknown' END AS outcome
FROM (SELECT location_id, tract_geoid_true, unnest(['all', 'singletons', 'degauss']) AS rule FROM reference_points)
LEFT JOIN sums USING (location_id, rule) LEFT JOIN spreads USING (location_id, rule)
LEFT JOIN centres USING (location_id, rule) LEFT JOIN tracts USING (lat, lon)
