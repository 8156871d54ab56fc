-- uses: site_day_panel
SELECT state_fips, date, count(*) AS sites, sum(in_state)::BIGINT AS in_state, sum(out_state)::BIGINT AS out_state,
       sum(distance_from_home * weekly_visitor_counts)
           / nullif(sum(weekly_visitor_counts) FILTER (distance_from_home IS NOT NULL), 0) AS distance_from_home,
       sum(median_dwell * weekly_visit_counts)
           / nullif(sum(weekly_visit_counts) FILTER (median_dwell IS NOT NULL), 0) AS median_dwell,
       count(*) - count(in_state) AS sites_without_flows,
       count(*) - count(distance_from_home) AS sites_without_distance
FROM site_day_panel
WHERE weekly_visit_counts IS NOT NULL
GROUP BY state_fips, date
