SELECT geocoder, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_tries,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status IN (429, 503)) AS n_busy,
    count(*) FILTER (status IS NULL) AS n_no_reply,
    n_tries - n_ok - n_busy - n_no_reply AS n_other,
    count(*) FILTER (attempt > 1) AS n_retries,
    avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * FROM geocoder_responses) GROUP BY geocoder, hour_start
