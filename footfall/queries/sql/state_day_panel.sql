-- uses: site_day_panel, state_flows
WITH totals AS (
    SELECT state_fips, date,
           if(count(visitors) = count(*), sum(visitors), NULL)::BIGINT AS visitors,
           if(count(weekly_visit_counts) = count(*), sum(weekly_visit_counts), NULL)::BIGINT AS weekly_visit_counts,
           if(count(weekly_visitor_counts) = count(*), sum(weekly_visitor_counts), NULL)::BIGINT
               AS weekly_visitor_counts,
           if(count(visitors_dur_1h) = count(*), sum(visitors_dur_1h), NULL)::BIGINT AS visitors_dur_1h,
           if(count(visitors_dur_1_4h) = count(*), sum(visitors_dur_1_4h), NULL)::BIGINT AS visitors_dur_1_4h,
           if(count(visitors_dur_4h) = count(*), sum(visitors_dur_4h), NULL)::BIGINT AS visitors_dur_4h,
           if(count(in_state) = count(*), sum(in_state), NULL)::BIGINT AS in_state,
           if(count(out_state) = count(*), sum(out_state), NULL)::BIGINT AS out_state,
           if(count(if(weekly_visitor_counts = 0, 0, distance_from_home * weekly_visitor_counts)) = count(*),
              sum(distance_from_home * weekly_visitor_counts) / nullif(sum(weekly_visitor_counts), 0),
              NULL) AS distance_from_home,
           if(count(if(weekly_visit_counts = 0, 0, median_dwell * weekly_visit_counts)) = count(*),
              sum(median_dwell * weekly_visit_counts) / nullif(sum(weekly_visit_counts), 0),
              NULL) AS median_dwell
    FROM site_day_panel
    GROUP BY state_fips, date
)
SELECT state_fips, date, pop,
       visitors, weekly_visit_counts, weekly_visitor_counts, visitors_dur_1h, visitors_dur_1_4h, visitors_dur_4h,
       distance_from_home, median_dwell, in_state, out_state,
       within_state_visitors, outof_state_visitors, left_state_visitors,
       eyear, eweek, dow, year20, holiday, cf_date, elective_ban, stay_at_home, nonessential, stay_at_home_ne,
       surgical, surgical2, relative_time_elective, relative_time_stayhome,
       coalesce(COLUMNS('.*_per100k'), 0) AS "\0"
FROM totals
JOIN policy_calendar USING (state_fips, date)
LEFT JOIN state_flows USING (state_fips, date)
LEFT JOIN (FROM case_rates WHERE county_fips IS NULL) AS rates USING (state_fips, date)
LEFT JOIN (FROM populations WHERE county_fips IS NULL) AS residents USING (state_fips)
