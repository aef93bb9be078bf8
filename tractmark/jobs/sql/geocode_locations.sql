WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY location_id, geocoder ORDER BY sent_at, response_id) AS tries
    FROM (SELECT DISTINCT * FROM geocoder_responses)
), possible AS (
    SELECT *, unnest(generate_series(1, 10)) AS tries
    FROM (SELECT location_id, unnest(['postgis', 'degauss', 'nominatim']) AS geocoder FROM locations)
), last_tries AS (
    SELECT location_id, geocoder, tries::INT AS tries, response_id, status
    FROM possible LEFT JOIN numbered USING (location_id, geocoder, tries)
    WHERE tries = 10 OR coalesce(status, 0) NOT IN (429, 503)
    QUALIFY row_number() OVER (PARTITION BY location_id, geocoder ORDER BY tries) = 1
), counts AS (SELECT response_id, count(*) AS n FROM parse_geocoder_responses GROUP BY ALL)
SELECT last_tries.*, coalesce(n, 0) AS n_candidates,
    CASE WHEN n > 0 THEN 'matched' WHEN status = 200 THEN 'no_match' ELSE 'error' END AS outcome
FROM last_tries LEFT JOIN counts USING (response_id)
