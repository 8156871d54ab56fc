-- Tests each place against every edge at its latitude, with a ray that runs west.
WITH outlines AS (
    SELECT geoid, unnest(rings) AS ring FROM counties
), corners AS (
    SELECT geoid, unnest(ring[1:-2]) AS a, unnest(ring[2:]) AS b FROM outlines
), edges AS (
    SELECT geoid, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM corners
), holders AS (
    SELECT placekey, geoid
    FROM places JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING count(*) FILTER (
               (y1 > latitude) <> (y2 > latitude) AND x1 + (latitude - y1) / (y2 - y1) * (x2 - x1) < longitude
           ) % 2 = 1
        OR bool_or(
               longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
               AND (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1)
           )
)
SELECT placekey, geoid AS county_fips
FROM places LEFT JOIN holders USING (placekey)
