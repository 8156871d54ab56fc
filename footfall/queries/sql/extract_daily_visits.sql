SELECT placekey, start_date + replace(day_column, 'visits_by_day', '')::INTEGER AS date,
       raw_visit_counts, raw_visitor_counts, visitors
FROM (UNPIVOT monthly_patterns ON COLUMNS('visits_by_day.*') INTO NAME day_column VALUE visitors)
WHERE regexp_matches(source_file, '_patterns_(2018|2019|2020)')
  AND placekey IN (SELECT placekey FROM facilities)
