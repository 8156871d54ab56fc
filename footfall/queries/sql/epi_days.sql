-- The epidemiological calendar from its definition: week 1 starts on the Sunday on or before 4 January.
WITH years AS (
    SELECT eyear::INTEGER AS eyear, make_date(eyear, 1, 4) - dayofweek(make_date(eyear, 1, 4))::INTEGER AS first_day
    FROM range(1990, 2042) AS numbers(eyear)
), days AS (
    SELECT this.eyear, this.first_day, unnest(range(later.first_day - this.first_day))::INTEGER AS elapsed
    FROM years AS this JOIN years AS later ON later.eyear = this.eyear + 1
), months AS (
    SELECT first_day + elapsed AS date, eyear, elapsed // 7 + 1 AS eweek, elapsed % 7 + 1 AS dow,
           date_trunc('month', date)::DATE AS earlier, last_day(date) + 1 AS later
    FROM days
)
SELECT date, eyear, eweek, dow, if(date - earlier < later - date, earlier, later) AS month_start
FROM months
