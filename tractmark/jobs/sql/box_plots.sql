WITH plotted AS (
    FROM (
        SELECT 'geocoder' AS plot, geocoder, 'all' AS subgroup, gc_diff_m AS y FROM build_exploration_comparison
        UNION ALL SELECT 'class', geocoder, coalesce(loc_class, 'none'), gc_diff_m FROM build_exploration_comparison
        UNION ALL SELECT 'multiplicity', geocoder, multiplicity, error_m FROM reply_errors
        UNION ALL SELECT 'band', '', band, gc_diff_m FROM band_errors
    ) WHERE y <= 1000
    UNION ALL SELECT 'nominatim_log', '', multiplicity, log10(gc_diff_m) FROM nominatim_errors WHERE gc_diff_m > 0
), boxes AS (
    SELECT plot, geocoder, subgroup, quantile_cont(y, 0.25) AS q25, median(y) AS q50, quantile_cont(y, 0.75) AS q75
    FROM plotted GROUP BY ALL
), judged AS (
    SELECT *, y BETWEEN q25 - 1.5 * (q75 - q25) AND q75 + 1.5 * (q75 - q25) AS is_near
    FROM plotted JOIN boxes USING (plot, geocoder, subgroup)
)
SELECT plot, geocoder, subgroup, count(*) AS n, min(y) FILTER (is_near) AS whisker_low, q25, q50, q75,
    max(y) FILTER (is_near) AS whisker_high, count(*) FILTER (NOT is_near) AS n_outliers
FROM judged GROUP BY ALL
