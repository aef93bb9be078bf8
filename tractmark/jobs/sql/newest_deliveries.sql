SELECT * EXCLUDE (file_name, line_no) FROM ingest_location_csv
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1
