-- uses: county_flow_grid, populations, case_rates, site_roster, policy_calendar
SELECT placekey, county_fips AS home_county_fips, date, visitor_count, pop,
       coalesce(COLUMNS('.*_per100k'), 0) AS "\0", state_fips,
       eyear, eweek, dow, year20, holiday, cf_date, elective_ban, stay_at_home, nonessential, stay_at_home_ne,
       surgical, surgical2, relative_time_elective, relative_time_stayhome,
       region_code, naics_code, medication_site, surgical_site
FROM county_flow_grid
JOIN (SELECT county_fips, pop FROM populations) AS residents USING (county_fips)
JOIN site_roster USING (placekey)
JOIN policy_calendar USING (state_fips, date)
LEFT JOIN (SELECT * EXCLUDE (state_fips) FROM case_rates) AS rates USING (county_fips, date)
