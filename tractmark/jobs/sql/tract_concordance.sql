WITH shares AS (
    SELECT location_id, geocoder, result_count, avg(gc_tract_correct::INT) AS share FROM build_comparison GROUP BY ALL
)
SELECT geocoder,
    count(share) FILTER (result_count = 1) AS n_single,
    count(*) FILTER (result_count = 1 AND share = 1) AS n_single_correct,
    100 * n_single_correct / nullif(n_single, 0) AS pct_single_correct,
    count(share) FILTER (result_count > 1) AS n_multiple,
    count(*) FILTER (result_count > 1 AND share = 1) AS n_all_correct,
    100 * n_all_correct / nullif(n_multiple, 0) AS pct_all_correct,
    count(*) FILTER (result_count > 1 AND share > 0) AS n_any_correct,
    100 * n_any_correct / nullif(n_multiple, 0) AS pct_any_correct
FROM shares GROUP BY geocoder
