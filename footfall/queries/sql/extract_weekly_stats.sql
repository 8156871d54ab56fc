SELECT placekey, start_date AS date, * EXCLUDE (placekey, start_date, source_file)
FROM weekly_patterns
WHERE regexp_matches(source_file, '_patterns_(2018|2019|2020)')
  AND placekey IN (SELECT placekey FROM facilities)
