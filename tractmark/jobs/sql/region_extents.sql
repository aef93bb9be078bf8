SELECT pane, count(*) AS n_locations, min(longitude) AS min_lon, max(longitude) AS max_lon,
    min(latitude) AS min_lat, max(latitude) AS max_lat
FROM reference_points GROUP BY ALL
