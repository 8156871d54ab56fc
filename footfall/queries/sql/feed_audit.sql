WITH deliveries AS (
    SELECT 'monthly' AS feed, source_file, placekey, start_date, raw_visit_counts,
           list_sum(list_value(*COLUMNS('visits_by_day.*'))) AS parts
    FROM monthly_patterns
    UNION ALL
    SELECT 'weekly', source_file, placekey, start_date, raw_visit_counts,
           list_sum(list_value(*COLUMNS('visitors_dur.*')))
    FROM weekly_patterns
), dated AS (
    SELECT *, try_strptime(regexp_extract(source_file, '[0-9]{4}_[0-9]{2}_[0-9]{2}'), '%Y_%m_%d')::DATE AS file_date
    FROM deliveries
)
SELECT feed, source_file, count(*) AS row_count, count(DISTINCT placekey) AS places,
       count(*) - count(DISTINCT (placekey, start_date)) AS repeated_rows,
       count(*) FILTER (start_date < file_date) AS late_rows,
       count(*) FILTER (raw_visit_counts <> coalesce(parts, 0)) AS mismatched_rows,
       count(*) FILTER (raw_visit_counts IS NULL) AS no_total_rows
FROM dated
GROUP BY ALL
