SELECT * EXCLUDE (rule) FROM centroid_choices WHERE rule = 'all'
