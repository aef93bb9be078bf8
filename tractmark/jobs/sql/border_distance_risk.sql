-- In the gnomonic projection around a location, edges are straight and distance is an arctangent.
WITH rings AS (
    SELECT location_id, radians(latitude) AS phi, longitude, unnest(flatten(geometry)) AS ring
    FROM reference_points JOIN census_areas ON layer = 'tract_2020' AND geoid = tract_geoid_true
), corners AS (
    SELECT location_id, phi, longitude, ring_id, generate_subscripts(ring, 1) AS place, unnest(ring) AS v
    FROM (SELECT *, row_number() OVER () AS ring_id FROM rings)
), projected AS (
    SELECT location_id, ring_id, place, radians(v.lat) AS lat, radians(v.lon - longitude) AS east,
        sin(phi) * sin(lat) + cos(phi) * cos(lat) * cos(east) AS up,
        cos(lat) * sin(east) / up AS x, (cos(phi) * sin(lat) - sin(phi) * cos(lat) * cos(east)) / up AS y
    FROM corners
), edges AS (
    SELECT location_id, x, y, lead(x) OVER along - x AS dx, lead(y) OVER along - y AS dy,
        least(greatest(-(x * dx + y * dy) / (dx * dx + dy * dy), 0), 1) AS t
    FROM projected WINDOW along AS (PARTITION BY ring_id ORDER BY place)
), nearest AS (
    SELECT location_id, 6371010 * atan(min(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2)))) AS border_m
    FROM edges GROUP BY ALL
)
SELECT geocoder, list_filter([0, 10, 30, 100, 300, 1000, 3000], lambda start: start <= border_m)[-1] AS from_m,
    count(*) AS n, count(*) FILTER (NOT gc_tract_correct) AS n_wrong, 100 * n_wrong / n AS pct_wrong
FROM build_exploration_comparison JOIN nearest USING (location_id)
WHERE result_count = 1 AND gc_tract_correct IS NOT NULL GROUP BY geocoder, from_m
