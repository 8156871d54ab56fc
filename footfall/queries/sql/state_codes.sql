SELECT DISTINCT state_code AS state_fips, postal, state_name
FROM counties
