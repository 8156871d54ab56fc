-- uses: site_day_panel
SELECT placekey, date, relative_time_elective, visitors,
       row_number() OVER (ORDER BY relative_time_elective NULLS LAST, placekey, date) AS position,
       coalesce(relative_time_elective BETWEEN -49 AND 49, false) AS in_range
FROM site_day_panel
