SELECT coalesce(p.loc_class, 'none') AS true_class,
    if(tier IS NULL, 'unresolved', coalesce(r.loc_class, 'none')) AS geocoded_class,
    count(*) AS n_locations, 100 * count(*) / sum(count(*)) OVER (PARTITION BY true_class) AS pct_of_true_class
FROM reference_points p JOIN resolve_addresses r USING (location_id) GROUP BY true_class, geocoded_class
