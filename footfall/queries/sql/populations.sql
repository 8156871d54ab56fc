-- uses: case_counts
SELECT DISTINCT state_fips, county_fips, pop
FROM case_counts
