-- uses: daily_visits_filled, weekly_stats_filled
SELECT placekey, date,
       coalesce(raw_visit_counts, 0) AS weekly_visit_counts,
       coalesce(raw_visitor_counts, 0) AS weekly_visitor_counts,
       coalesce(visitors_dur_lt5 + visitors_dur_5_10 + visitors_dur_11_20 + visitors_dur_21_60, 0) AS visitors_dur_1h,
       coalesce(visitors_dur_61_120 + visitors_dur_121_240, 0) AS visitors_dur_1_4h,
       coalesce(visitors_dur_gt240, 0) AS visitors_dur_4h,
       distance_from_home, median_dwell
FROM daily_visits_filled LEFT JOIN weekly_stats_filled USING (placekey, date)
WHERE date IN (SELECT date FROM weekly_stats_filled)
