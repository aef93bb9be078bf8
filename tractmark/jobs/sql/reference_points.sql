SELECT DISTINCT location_id, lat_input AS latitude, long_input AS longitude, tract_geoid_true, loc_class,
    coalesce(
        MAP {'02': 'Alaska', '15': 'Hawaii', '60': 'American Samoa',
             '72': 'Puerto Rico & USVI', '78': 'Puerto Rico & USVI'}[tract_geoid_true[:2]],
        if(tract_geoid_true[:2] > '60', 'Guam & Northern Marianas', 'Continental US')
    ) AS pane
FROM truth_per_geocoder WHERE NOT input_qc_fail
