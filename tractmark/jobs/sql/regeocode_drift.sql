WITH olds AS (
    FROM candidates_with_tracts WHERE lat_gc IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location_id, geocoder ORDER BY result_id) = 1
), news AS (
    FROM current_candidates WHERE lat_gc IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY location_id, geocoder ORDER BY result_id) = 1
), changes AS (
    SELECT geocoder, distance_m(o.lat_gc, o.long_gc, n.lat_gc, n.long_gc) AS shift_m,
        CASE WHEN o.lat_gc IS NULL AND n.lat_gc IS NULL THEN 'neither'
             WHEN o.lat_gc IS NULL THEN 'gained' WHEN n.lat_gc IS NULL THEN 'lost'
             WHEN o.tract_geoid IS DISTINCT FROM n.tract_geoid THEN 'tract_changed'
             WHEN shift_m >= 100 THEN 'moved' ELSE 'stable' END AS change
    FROM current_responses JOIN locations USING (location_id)
    LEFT JOIN olds o USING (location_id, geocoder) LEFT JOIN news n USING (location_id, geocoder)
)
SELECT geocoder, change, count(*) AS n_locations, median(shift_m) AS median_shift_m FROM changes GROUP BY ALL
