-- uses: extract_tract_visits, tract_devices
SELECT placekey, left(census_tract, 5) AS county_fips, flows.date,
       if(count(visitor_count + number_devices_residing) = count(*),
          sum(least(visitor_count, number_devices_residing)), NULL)::BIGINT AS visitor_count
FROM extract_tract_visits AS flows
JOIN tract_devices ON census_tract = origin_census_tract AND tract_devices.date = flows.date
WHERE regexp_matches(origin_census_tract, '^[0-9]{2}')
GROUP BY ALL
