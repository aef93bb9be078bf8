SELECT location_id, geocoder, if(count(*) > 1, 'Multiple', 'Single') AS multiplicity,
    if(bool_or(gc_diff_m IS NULL), NULL, avg(gc_diff_m)) AS error_m
FROM build_comparison GROUP BY ALL
