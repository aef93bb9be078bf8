SELECT loc_class, count(*) AS n_locations FROM reference_points GROUP BY ALL
