WITH points AS (SELECT latitude AS lat, longitude AS lon FROM newest_deliveries),
found AS (
    SELECT lat AS latitude, lon AS longitude,
        min(geoid) FILTER (layer = 'tract_2020') AS tract_geoid,
        min(geoid) FILTER (layer = 'tract_2010') AS geoid10,
        min_by(stusps, geoid) FILTER (layer = 'state') AS state_spatial,
        bool_or(layer = 'tribal') AS is_tribal
    FROM areas_holding(points, '%') LEFT JOIN census_areas USING (layer, geoid) GROUP BY ALL
)
SELECT location_id, exported_at, d.latitude, d.longitude, tract_geoid,
    CASE WHEN code IS NULL THEN 'territory' WHEN is_tribal THEN 'tribal'
         ELSE ruca_urban || ' nontribal' END AS loc_class,
    if(state_spatial IS NULL, true, state_spatial != state_abbr) AS qc_fail
FROM newest_deliveries d
LEFT JOIN found USING (latitude, longitude)
LEFT JOIN ruca_codes USING (geoid10)
LEFT JOIN state_codes ON code = state_abbr
