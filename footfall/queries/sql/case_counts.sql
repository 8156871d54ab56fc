WITH days AS (
    SELECT state_fips, county_fips, strptime(day_column, 'd%Y_%m_%d')::DATE AS date, cum_cases, population AS pop
    FROM county_cases UNPIVOT INCLUDE NULLS (cum_cases FOR day_column IN (COLUMNS('^d[0-9]{4}_')))
    WHERE state_fips < '57' AND population IS NOT NULL
)
SELECT state_fips, lpad(county_fips, 5, '0') AS county_fips, date, cum_cases, pop
FROM days
WHERE days.county_fips <> '0'
UNION ALL
SELECT state_fips, NULL, date, if(count(cum_cases) = count(*), sum(cum_cases), NULL)::BIGINT, sum(pop)::BIGINT
FROM days
GROUP BY state_fips, date
