SELECT location_id, layer, geoid FROM true_points JOIN areas_holding(true_points, '%') USING (lat, lon)
