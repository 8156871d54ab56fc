SELECT placekey, origin_code AS origin_block_group, visitor_count,
       try_strptime(regexp_extract(source_file, '[0-9]{4}_[0-9]{2}_[0-9]{2}'), '%Y_%m_%d')::DATE AS date
FROM origin_flows
WHERE regexp_matches(source_file, '_cbgs_(2018|2019|2020)')
  AND placekey IN (SELECT placekey FROM facilities)
  AND date IS NOT NULL
