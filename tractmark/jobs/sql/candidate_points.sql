SELECT location_id, geocoder, result_id, lat_gc AS lat, long_gc AS lon FROM normalize_candidates
