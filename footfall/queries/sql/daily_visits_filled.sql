-- uses: extract_daily_visits
WITH spans AS (
    SELECT placekey, min(date) AS first_date, max(date) AS last_date FROM extract_daily_visits GROUP BY ALL
), grid AS (
    SELECT placekey, date
    FROM spans JOIN (SELECT DISTINCT date FROM extract_daily_visits) ON date BETWEEN first_date AND last_date
)
SELECT placekey, date, coalesce(max(visitors), 0) AS visitors
FROM grid LEFT JOIN extract_daily_visits USING (placekey, date)
GROUP BY ALL
