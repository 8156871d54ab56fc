-- uses: case_counts
SELECT state_fips, county_fips, date,
       cum_cases * 1e5 / nullif(pop, 0) AS cum_cases_per100k,
       (cum_cases - lag(cum_cases, 1, 0) OVER series) * 1e5 / nullif(pop, 0) AS new_cases_per100k,
       (cum_cases - lag(cum_cases, 7, 0) OVER series) / 7 * 1e5 / nullif(pop, 0) AS new7_cases_per100k
FROM case_counts
WINDOW series AS (PARTITION BY state_fips, county_fips ORDER BY date)
