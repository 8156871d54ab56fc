-- uses: place_counties, case_counts
WITH areas AS (SELECT DISTINCT state_fips, county_fips, pop FROM case_counts),
pairs AS (
    SELECT placekey, coalesce(places.county_fips, areas.county_fips) AS county_fips, state_fips, pop,
           CASE WHEN state_fips IS NULL THEN 'places' WHEN placekey IS NULL THEN 'areas' ELSE 'both' END AS found_in
    FROM place_counties AS places FULL JOIN areas ON places.county_fips IS NOT DISTINCT FROM areas.county_fips
)
SELECT 'inner' AS join_type, * FROM pairs WHERE found_in = 'both'
UNION ALL SELECT 'left', * FROM pairs WHERE found_in <> 'areas'
UNION ALL SELECT 'full', * FROM pairs
