-- uses: site_counties, policy_calendar, site_weeks, site_flow_split, case_rates
SELECT placekey, date, state_fips, county_fips, pop,
       visitors, weekly_visit_counts, weekly_visitor_counts, visitors_dur_1h, visitors_dur_1_4h, visitors_dur_4h,
       distance_from_home, median_dwell, in_state, out_state,
       eyear, eweek, dow, year20, holiday, cf_date, elective_ban, stay_at_home, nonessential, stay_at_home_ne,
       surgical, surgical2, relative_time_elective, relative_time_stayhome,
       coalesce(COLUMNS('.*_per100k'), 0) AS "\0",
       region_code, naics_code, medication_site, surgical_site
FROM daily_visits_filled
JOIN site_counties USING (placekey)
JOIN site_roster USING (placekey)
JOIN policy_calendar USING (state_fips, date)
LEFT JOIN site_weeks USING (placekey, date)
LEFT JOIN site_flow_split USING (placekey, date)
LEFT JOIN case_rates USING (state_fips, county_fips, date)
