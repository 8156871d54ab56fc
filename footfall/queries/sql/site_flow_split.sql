-- uses: state_flow_grid, site_weeks, site_roster
SELECT placekey, date,
       sum(if(origin_state = state_fips, visitor_count, 0))::BIGINT AS in_state,
       sum(if(origin_state = state_fips, 0, visitor_count))::BIGINT AS out_state
FROM state_flow_grid JOIN site_weeks USING (placekey, date) JOIN site_roster USING (placekey)
GROUP BY ALL
