SELECT band, loc_class, gc_diff_m FROM banded_candidates WHERE gc_diff_m IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY location_id, band) = 1
