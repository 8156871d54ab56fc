-- uses: extract_weekly_stats
WITH spans AS (
    SELECT placekey, min(date) AS first_date, max(date) AS last_date FROM extract_weekly_stats GROUP BY ALL
), grid AS (
    SELECT placekey, date
    FROM spans JOIN (SELECT DISTINCT date FROM extract_weekly_stats) ON date BETWEEN first_date AND last_date
)
SELECT placekey, date, coalesce(max(COLUMNS('^raw_.*')), 0) AS "\0", max(distance_from_home) AS distance_from_home,
       coalesce(max(COLUMNS('^(median_dwell|visitors_dur).*')), 0) AS "\0"
FROM grid LEFT JOIN extract_weekly_stats USING (placekey, date)
GROUP BY ALL
