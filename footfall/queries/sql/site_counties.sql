-- uses: site_roster, place_counties, populations
SELECT placekey, county_fips, pop
FROM site_roster JOIN place_counties USING (placekey) JOIN populations USING (county_fips)
QUALIFY row_number() OVER (PARTITION BY placekey ORDER BY county_fips) = 1
