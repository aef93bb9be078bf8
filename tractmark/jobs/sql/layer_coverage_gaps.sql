SELECT 'state_without_2020_tracts' AS gap, state_fips AS code FROM census_areas
WHERE layer = 'state' AND state_fips NOT IN (SELECT state_fips FROM census_areas WHERE layer = 'tract_2020')
UNION SELECT 'state_without_2010_tracts', state_fips FROM census_areas
WHERE layer = 'state' AND state_fips NOT IN (SELECT state_fips FROM census_areas WHERE layer = 'tract_2010')
UNION SELECT 'tract_without_ruca', geoid FROM census_areas
WHERE layer = 'tract_2010' AND geoid NOT IN (SELECT geoid10 FROM ruca_codes)
UNION SELECT 'ruca_without_tract', geoid10 FROM ruca_codes
WHERE geoid10 NOT IN (SELECT geoid FROM census_areas WHERE layer = 'tract_2010')
UNION SELECT 'address_state_unknown', state_abbr FROM locations
WHERE state_abbr NOT IN (SELECT stusps FROM census_areas WHERE layer = 'state')
