WITH flows AS (
    SELECT *, contains(source_file, '_tract_') AS is_tract,
           try_strptime(regexp_extract(source_file, '[0-9]{4}_[0-9]{2}_[0-9]{2}'), '%Y_%m_%d')::DATE AS date
    FROM origin_flows
    WHERE contains(source_file, '_tract_') OR contains(source_file, '_cbgs_')
),
tracts AS (
    SELECT placekey, date, origin_code AS tract, count(*) AS row_count, sum(visitor_count)::BIGINT AS visitors
    FROM flows WHERE is_tract AND date IS NOT NULL GROUP BY ALL
),
block_groups AS (
    SELECT placekey, date, origin_code[:11] AS tract, count(*) AS row_count, sum(visitor_count)::BIGINT AS visitors
    FROM flows WHERE NOT is_tract AND date IS NOT NULL GROUP BY ALL
)
SELECT coalesce(t.placekey, g.placekey) AS placekey, coalesce(t.date, g.date) AS date,
       coalesce(t.tract, g.tract) AS tract,
       coalesce(t.row_count, 0) AS tract_rows, coalesce(g.row_count, 0) AS group_rows,
       t.visitors AS tract_visitors, g.visitors AS group_visitors,
       CASE WHEN g.row_count IS NULL THEN 'tract_only'
            WHEN t.row_count IS NULL THEN 'groups_only'
            WHEN t.visitors IS NULL OR g.visitors IS NULL THEN 'unknown'
            WHEN g.visitors = t.visitors THEN 'equal'
            WHEN g.visitors < t.visitors THEN 'groups_lower'
            ELSE 'groups_higher' END AS status
FROM tracts AS t FULL JOIN block_groups AS g
    ON t.placekey = g.placekey AND t.date = g.date AND t.tract IS NOT DISTINCT FROM g.tract
