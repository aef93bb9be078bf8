-- Every ring of every area with a generous box, once for each degree of latitude that it reaches.
WITH areas AS (
    SELECT layer, geoid, geometry FROM census_areas
    UNION ALL SELECT 'tribal', area_id::VARCHAR, geometry FROM tribal_areas
), polygons AS (
    SELECT layer, geoid, generate_subscripts(geometry, 1) AS polygon_no, unnest(geometry) AS rings FROM areas
), boxed AS (
    SELECT *,
        list_transform(ring, lambda v: v.lon) AS lons,
        list_transform(ring, lambda v: v.lat) AS lats,
        list_max(lons) - list_min(lons) > 180 AS wraps
    FROM (SELECT * EXCLUDE (rings), generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons)
)
SELECT layer, geoid, polygon_no, ring_no, ring,
    if(wraps, -180, list_min(lons)) AS west,
    if(wraps, 180, list_max(lons)) AS east,
    list_min(lats) - 0.01 AS south,
    list_max(lats) + 0.01 AS north,
    unnest(generate_series(floor(south)::INT, floor(north)::INT)) AS degree
FROM boxed
