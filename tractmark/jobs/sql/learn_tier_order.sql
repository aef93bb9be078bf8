WITH usable AS (FROM banded_candidates WHERE result_count = 1 AND tract_geoid IS NOT NULL),
learned AS (
    SELECT band, row_number() OVER (ORDER BY avg(gc_diff_m), band)::INT AS priority,
        count(*) AS n_train, avg(gc_diff_m) AS mean_error_m
    FROM usable WHERE location_id % 5 != 0 GROUP BY band
), choices AS (
    FROM usable JOIN learned USING (band) WHERE location_id % 5 = 0
    QUALIFY rank() OVER (PARTITION BY location_id ORDER BY priority) = 1
)
SELECT learned.*, count(location_id) AS n_chosen,
    count(*) FILTER (gc_tract_correct) AS n_correct, count(*) FILTER (NOT gc_tract_correct) AS n_wrong
FROM learned LEFT JOIN choices USING (band) GROUP BY ALL
