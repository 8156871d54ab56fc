-- uses: daily_visits_filled
WITH earlier AS (
    SELECT placekey, start_date + replace(day_column, 'visits_by_day', '')::INTEGER AS date, visitors
    FROM (UNPIVOT monthly_patterns ON COLUMNS('visits_by_day.*') INTO NAME day_column VALUE visitors)
    WHERE regexp_matches(source_file, '_patterns_(2018|2019)') AND placekey IN (SELECT placekey FROM facilities)
), spans AS (
    SELECT placekey, min(date) AS first_date, max(date) AS last_date FROM earlier GROUP BY ALL
), first_panel AS (
    SELECT placekey, date, coalesce(max(visitors), 0) AS previous_visitors
    FROM spans
    JOIN (SELECT DISTINCT date FROM earlier) ON date BETWEEN first_date AND last_date
    LEFT JOIN earlier USING (placekey, date)
    GROUP BY ALL
)
SELECT placekey, date, visitors, previous_visitors,
       CASE WHEN previous_visitors IS NULL THEN 'inserted'
            WHEN previous_visitors = visitors THEN 'kept'
            ELSE 'updated' END AS change
FROM daily_visits_filled LEFT JOIN first_panel USING (placekey, date)
