SELECT location_id, latitude AS lat, longitude AS lon FROM locations
