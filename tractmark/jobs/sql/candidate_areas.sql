SELECT * FROM candidate_points JOIN areas_holding(candidate_points, 'tr%') USING (lat, lon)
