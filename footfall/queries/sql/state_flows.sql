-- uses: state_flow_grid, site_roster
WITH ends AS (
    SELECT unnest(list_distinct([state_fips, origin_state])) AS state, state_fips AS site_state,
           origin_state, date, visitor_count
    FROM state_flow_grid JOIN site_roster USING (placekey)
)
SELECT state AS state_fips, date,
       sum(if(site_state = state AND origin_state = state, visitor_count, 0))::BIGINT AS within_state_visitors,
       sum(if(origin_state <> state, visitor_count, 0))::BIGINT AS outof_state_visitors,
       sum(if(site_state <> state, visitor_count, 0))::BIGINT AS left_state_visitors
FROM ends
GROUP BY ALL
