WITH failed AS (
    SELECT location_id, l.state_abbr, latitude, longitude
    FROM locations l JOIN state_qc_flags USING (location_id) WHERE qc_fail
), trials AS (
    SELECT *, 'swapped' AS slip, longitude AS lat, latitude AS lon FROM failed
    UNION ALL SELECT *, 'longitude_sign', latitude, -longitude FROM failed
    UNION ALL SELECT *, 'latitude_sign', -latitude, longitude FROM failed
), found AS (
    SELECT lat, lon, min_by(stusps, geoid) AS state_abbr
    FROM areas_holding(trials, 'state') JOIN census_areas USING (layer, geoid) GROUP BY ALL
)
SELECT location_id, state_abbr, latitude, longitude, slip, lat AS repaired_lat, lon AS repaired_lon
FROM trials JOIN found USING (lat, lon, state_abbr)
