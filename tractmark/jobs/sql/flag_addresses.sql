SELECT location_id, flag, flag = 'ok' AS successful
FROM locations l JOIN street_line_flags f ON l.address_1 IS NOT DISTINCT FROM f.address_1
