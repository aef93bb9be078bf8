SELECT geoid, name,
    count(*) FILTER (loc_class = 'nonurban nontribal') AS n_nonurban,
    count(*) FILTER (loc_class = 'urban nontribal') AS n_urban,
    count(*) FILTER (loc_class = 'tribal') AS n_tribal,
    count(*) FILTER (loc_class = 'territory') AS n_territory,
    count(loc_class) AS n_total
FROM census_areas LEFT JOIN location_areas USING (layer, geoid) LEFT JOIN reference_points USING (location_id)
WHERE layer = 'state_cb' GROUP BY ALL
