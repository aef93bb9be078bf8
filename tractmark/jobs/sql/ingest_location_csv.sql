WITH split AS (
    SELECT DISTINCT *, regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,"]*),', 1) AS raw
    FROM location_lines WHERE line_no > 1
), cleaned AS (
    SELECT *, list_transform(raw, lambda field: nullif(nullif(trim(
        if(contains(field, '"'), replace(trim(field)[2:-2], '""', '"'), field), ' '), ''), 'NA')) AS fields
    FROM split WHERE len(raw) = 9 AND array_to_string(raw, ',') = line
)
SELECT file_name, line_no, exported_at, try_cast(fields[1] AS BIGINT) AS location_id,
    fields[2] AS location_source_value, fields[3] AS address_1, fields[4] AS city, fields[5] AS state,
    fields[6] AS zip, fields[7] AS state_abbr,
    if(regexp_full_match(fields[8], '[-+.eE0-9]+'), try_cast(fields[8] AS DOUBLE), NULL) AS latitude,
    if(regexp_full_match(fields[9], '[-+.eE0-9]+'), try_cast(fields[9] AS DOUBLE), NULL) AS longitude
FROM cleaned WHERE regexp_full_match(fields[1], '[-+]?[0-9]+') AND location_id IS NOT NULL
