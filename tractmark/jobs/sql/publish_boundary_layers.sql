WITH kept AS (
    SELECT *, flatten(geometry) AS rings, list_transform(flatten(rings), lambda v: v.lat) AS lats
    FROM census_areas
    WHERE layer IN ('state', 'state_cb', 'county')
        OR layer = 'tract_2010' AND (stusps = 'PR' OR stusps IN (SELECT code FROM state_codes))
        OR layer = 'tract_2020' AND state_fips != '74'
)
SELECT layer, state_fips, count(*) AS n_areas, sum(len(geometry))::BIGINT AS n_polygons,
    sum(len(rings) - len(geometry))::BIGINT AS n_holes, sum(len(lats))::BIGINT AS n_vertices,
    count(*) FILTER (list_max(flatten(list_transform(
        rings, lambda ring: list_transform(ring[2:], lambda v, i: abs(v.lon - ring[i].lon))))) > 180) AS n_crossing,
    min(list_min(lats)) AS min_lat, max(list_max(lats)) AS max_lat
FROM kept GROUP BY ALL
