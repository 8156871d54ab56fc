SELECT left(census_block_group, 5) AS county_fips, date_range_start::DATE AS date,
       sum(number_devices_residing)::BIGINT AS number_devices_residing
FROM home_panel
WHERE iso_country_code = 'US'
  AND try_strptime(regexp_extract(source_file, '[0-9]{4}_[0-9]{2}_[0-9]{2}'), '%Y_%m_%d')::DATE
      BETWEEN '2018-01-01' AND '2021-01-04'
GROUP BY ALL
