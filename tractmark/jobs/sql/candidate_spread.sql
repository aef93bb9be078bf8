WITH points AS (FROM candidate_points WHERE lat IS NOT NULL),
spreads AS (
    SELECT location_id, geocoder, max(distance_m(a.lat, a.lon, b.lat, b.lon)) AS spread_m
    FROM points a JOIN points b USING (location_id, geocoder) GROUP BY ALL
), sums AS (
    SELECT location_id, geocoder, count(*) AS n_pts,
        sum(cos(radians(lat)) * cos(radians(lon))) AS x,
        sum(cos(radians(lat)) * sin(radians(lon))) AS y,
        sum(sin(radians(lat))) AS z
    FROM points GROUP BY ALL
)
SELECT location_id, geocoder, n_pts, spread_m,
    degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon
FROM sums JOIN spreads USING (location_id, geocoder)
