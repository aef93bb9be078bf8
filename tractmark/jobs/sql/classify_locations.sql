WITH found AS (
    SELECT location_id, min(geoid) FILTER (layer = 'tract_2010') AS geoid10, bool_or(layer = 'tribal') AS is_tribal
    FROM location_areas GROUP BY ALL
)
SELECT location_id,
    if(code IS NULL, 'territory', 'state or DC') AS state_territory,
    ruca, ruca_urban,
    if(is_tribal, 'tribal', 'nontribal') AS tribal,
    CASE WHEN state_territory = 'territory' THEN 'territory'
         WHEN is_tribal THEN 'tribal' ELSE ruca_urban || ' nontribal' END AS loc_class
FROM (SELECT location_id, state_abbr FROM locations)
LEFT JOIN found USING (location_id) LEFT JOIN ruca_codes USING (geoid10)
LEFT JOIN state_codes ON code = state_abbr
