WITH towns AS (
    SELECT q.*, upper(trim(city, ' ')) AS city_key, count(*) OVER (PARTITION BY q.state_abbr, city_key) AS town_size
    FROM state_qc_flags q JOIN locations USING (location_id)
    WHERE q.state_abbr IS NOT NULL AND city_key != ''
)
SELECT state_abbr, city_key, state_spatial, count(*) AS n_misplaced, max(town_size) AS n_town,
    100 * n_misplaced / n_town AS pct_misplaced, n_misplaced >= 3 AND 4 * n_misplaced >= n_town AS is_batch
FROM towns WHERE qc_fail AND state_spatial IS NOT NULL GROUP BY state_abbr, city_key, state_spatial
