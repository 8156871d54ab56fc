-- uses: extract_daily_visits, epi_days
SELECT date, eyear, eweek, dow, (eyear = 2020)::INTEGER AS year20,
       ([eyear, eweek, dow] IN ([2019, 8, 1], [2019, 16, 5], [2019, 22, 1],
                                [2020, 8, 1], [2020, 12, 2], [2020, 15, 5], [2020, 22, 1]))::INTEGER AS holiday,
       max(date) OVER (PARTITION BY eweek, dow) AS cf_date, month_start
FROM epi_days
WHERE date IN (SELECT date FROM extract_daily_visits)
