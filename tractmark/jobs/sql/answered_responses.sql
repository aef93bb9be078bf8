SELECT DISTINCT * FROM geocoder_responses WHERE status = 200 AND geocoder IN ('postgis', 'degauss', 'nominatim')
