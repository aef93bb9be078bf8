SELECT geocoder, count(*) AS n_locations,
    count(*) FILTER (n = 1) AS n_single, count(*) FILTER (n > 1) AS n_multiple, count(*) FILTER (n = 0) AS n_none,
    100 * n_single / n_locations AS pct_single, 100 * n_multiple / n_locations AS pct_multiple,
    100 * n_none / n_locations AS pct_none
FROM (SELECT location_id, geocoder, count(lat_gc) AS n FROM build_comparison GROUP BY ALL) GROUP BY geocoder
