SELECT location_id, CASE
    WHEN change = 'unchanged' THEN 'kept'
    WHEN change = 'updated'
        AND [new.location_source_value, new.address_1, new.city, new.state, new.zip] IS NOT DISTINCT FROM
            [old.location_source_value, old.address_1, old.city, old.state, old.zip] THEN 'rescored'
    ELSE 'geocoded' END AS action
FROM upsert_locations AS new LEFT JOIN locations AS old USING (location_id)
