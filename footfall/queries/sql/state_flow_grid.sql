-- uses: extract_tract_visits
WITH flows AS (
    SELECT placekey, left(origin_census_tract, 2) AS origin_state, date, visitor_count
    FROM extract_tract_visits
    WHERE regexp_matches(origin_census_tract, '^[0-9]{2}')
), spans AS (
    SELECT placekey, min(date) AS first_date, max(date) AS last_date FROM flows GROUP BY ALL
), grid AS (
    SELECT placekey, unnest((SELECT list(DISTINCT origin_state) FROM flows)) AS origin_state, date
    FROM spans JOIN (SELECT DISTINCT date FROM flows) ON date BETWEEN first_date AND last_date
)
SELECT placekey, origin_state, date,
       if(count(visitor_count) = count(*), sum(visitor_count), 0)::BIGINT AS visitor_count
FROM grid LEFT JOIN flows USING (placekey, origin_state, date)
GROUP BY ALL
