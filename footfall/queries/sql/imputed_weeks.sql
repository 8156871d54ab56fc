-- uses: site_day_panel
WITH days AS (
    SELECT *, count(*) OVER (PARTITION BY placekey) AS n_days
    FROM site_day_panel
    WHERE eyear IN (2019, 2020) AND eweek BETWEEN 6 AND 23 AND dow BETWEEN 2 AND 6
), weeks AS (
    SELECT placekey, eyear, eweek, n_days, (min(weekly_visit_counts) <= 0)::INTEGER AS interpolated
    FROM days
    WHERE weekly_visit_counts IS NOT NULL
    GROUP BY ALL
)
SELECT placekey, eyear, eweek, interpolated, max(interpolated) OVER (PARTITION BY placekey) AS max_interpolated, n_days
FROM weeks
