SELECT * EXCLUDE (rating_limit, use_nominatim) FROM cascade_choices WHERE rating_limit = 10 AND NOT use_nominatim
