-- uses: capped_county_flows
WITH recent AS (
    SELECT * FROM capped_county_flows WHERE date >= '2019-01-01'
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT date) FROM recent)) AS date
    FROM (SELECT DISTINCT placekey, county_fips FROM recent)
)
SELECT placekey, county_fips, date, coalesce(visitor_count, 0) AS visitor_count
FROM grid LEFT JOIN recent USING (placekey, county_fips, date)
