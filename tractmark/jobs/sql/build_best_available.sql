SELECT c.* REPLACE (if(tier_main = 999, NULL, gc_tract_correct) AS gc_tract_correct), tier_main AS tier
FROM build_comparison c JOIN assign_candidate_tiers USING (location_id, geocoder)
WHERE result_count = 1 AND NOT input_qc_fail
QUALIFY rank() OVER (PARTITION BY location_id ORDER BY tier_main) = 1
