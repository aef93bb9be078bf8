SELECT * EXCLUDE (rating_limit, use_nominatim) FROM cascade_choices WHERE rating_limit = 20 AND use_nominatim
