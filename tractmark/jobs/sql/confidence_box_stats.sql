SELECT * EXCLUDE (geocoder) FROM box_plots WHERE plot IN ('band', 'nominatim_log')
