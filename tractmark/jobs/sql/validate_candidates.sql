WITH counted AS (
    SELECT *, location_id IN (SELECT location_id FROM locations) AS is_known,
        count(DISTINCT (degauss_precision, degauss_score)) OVER (PARTITION BY location_id, geocoder) AS n_kinds
    FROM normalize_candidates
), found AS (
    SELECT location_id, geocoder, unnest([
        if(NOT is_known, 'unknown_location', NULL),
        if(lat_gc IS NULL, 'no_point', NULL),
        if(lat_gc = 0 AND long_gc = 0, 'zero_point', NULL),
        if(geocoder = 'postgis' AND coalesce(postgis_rating, -1) NOT BETWEEN 0 AND 100, 'bad_rating', NULL),
        if(geocoder = 'degauss' AND coalesce(degauss_score, -1) NOT BETWEEN 0 AND 1, 'bad_score', NULL),
        if(geocoder = 'degauss' AND coalesce(degauss_precision, '')
           NOT IN ('range', 'street', 'intersection', 'zip', 'city'), 'bad_precision', NULL),
        if(n_kinds > 1, 'mixed_confidence', NULL)
    ]) AS problem
    FROM counted
)
SELECT *, count(*) AS n_rows FROM found WHERE problem IS NOT NULL GROUP BY ALL
