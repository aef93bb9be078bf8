SELECT location_id, gc_diff_m, if(count(*) OVER (PARTITION BY location_id) > 1, 'Multiple', 'Single') AS multiplicity
FROM build_exploration_comparison WHERE geocoder = 'nominatim' AND gc_diff_m IS NOT NULL
