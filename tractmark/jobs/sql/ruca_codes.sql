-- Without ruca_desc, whose wording is the library's own.
SELECT trim(tract_fips, ' ') AS geoid10,
    nullif(trim(primary_code, ' '), '') AS ruca,
    CASE WHEN ruca IN ('1', '2', '3') THEN 'urban'
         WHEN ruca IN ('4', '5', '6', '7', '8', '9', '10', '99') THEN 'nonurban' END AS ruca_urban
FROM ruca_sheet
WHERE regexp_full_match(geoid10, '[0-9]{11}')
QUALIFY row_number() OVER (PARTITION BY geoid10 ORDER BY row_no) = 1
