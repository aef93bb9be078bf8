WITH found AS (
    SELECT location_id, min(geoid) AS county_geoid, min_by(name, geoid) AS county_name
    FROM location_areas JOIN census_areas USING (layer, geoid) WHERE layer = 'county' GROUP BY ALL
), coded AS (
    SELECT location_id, county_geoid, county_name,
        if(regexp_full_match(zip, ' *[0-9]{5}(-[0-9]{4})? *'), trim(zip)[:5], NULL) AS zip5
    FROM locations LEFT JOIN found USING (location_id)
)
SELECT c.*, count(DISTINCT z.county_geoid) AS n_zip_counties,
    CASE WHEN c.county_geoid IS NULL THEN 'no_county' WHEN n_zip_counties = 0 THEN 'no_zip'
         WHEN bool_or(z.county_geoid = c.county_geoid) THEN 'agree' ELSE 'disagree' END AS verdict
FROM coded c LEFT JOIN zip_counties z ON z.zip = c.zip5
GROUP BY location_id, c.county_geoid, county_name, zip5
