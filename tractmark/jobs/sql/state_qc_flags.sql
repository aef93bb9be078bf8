WITH found AS (
    SELECT location_id, min_by(stusps, geoid) AS state_spatial
    FROM location_areas JOIN census_areas USING (layer, geoid) WHERE layer = 'state' GROUP BY ALL
)
SELECT location_id, state_abbr, state_spatial,
    if(state_spatial IS NULL, true, state_abbr != state_spatial) AS qc_fail
FROM locations LEFT JOIN found USING (location_id)
WHERE latitude IS NOT NULL
