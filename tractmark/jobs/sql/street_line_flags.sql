WITH lines AS (
    SELECT address_1, list_filter(string_split(upper(address_1), ' '), lambda word: word != '') AS words
    FROM (SELECT address_1 FROM locations UNION SELECT address_1 FROM footprints)
)
SELECT address_1,
    CASE WHEN coalesce(len(words), 0) = 0 THEN 'missing'
         WHEN regexp_matches(replace(array_to_string(words, ' '), '.', ''),
                             '(^|[^A-Z0-9])(PO BOX|P O BOX|POBOX|POST OFFICE BOX)($|[^A-Z])') THEN 'po_box'
         WHEN len(words) > 1 AND regexp_full_match(words[1], '[0-9]+([A-Z]|-[0-9]+)?') THEN 'ok'
         ELSE 'no_house_number' END AS flag
FROM lines
