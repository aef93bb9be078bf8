SELECT geocoder, m.n_locations, pct_single, pct_multiple, pct_none,
    s.median_m AS median_single_m, p.median_m AS median_multiple_m, pct_single_correct AS pct_tract_correct,
    (SELECT n_excluded FROM qc_counts) AS n_excluded,
    (SELECT pct_correct FROM best_available_report WHERE tier = 'total') AS best_pct_correct
FROM match_rate m
LEFT JOIN (FROM spatial_accuracy WHERE multiplicity = 'Single') s USING (geocoder)
LEFT JOIN (FROM spatial_accuracy WHERE multiplicity = 'Multiple') p USING (geocoder)
LEFT JOIN tract_concordance USING (geocoder)
