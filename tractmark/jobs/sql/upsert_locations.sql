WITH different AS (SELECT * EXCLUDE (exported_at) FROM newest_deliveries EXCEPT FROM locations)
SELECT *, if(location_id IN (SELECT location_id FROM locations), 'updated', 'inserted') AS change FROM different
UNION ALL
SELECT *, 'unchanged' FROM locations ANTI JOIN different USING (location_id)
