SELECT count(*) AS n_read, count(*) - count(latitude) AS n_no_latitude,
    count(*) FILTER (qc_fail) AS n_excluded, count(*) FILTER (NOT qc_fail) AS n_included,
    count(latitude) - count(qc_fail) AS n_undecided
FROM locations LEFT JOIN state_qc_flags USING (location_id)
