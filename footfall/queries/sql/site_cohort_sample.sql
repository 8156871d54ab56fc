-- uses: site_sample
WITH bans AS (
    SELECT placekey,
           min(date) FILTER (elective_ban = 1) AS elective_start, max(date) FILTER (elective_ban = 1) AS elective_end,
           min(date) FILTER (surgical2 = 1) AS surgical_start, max(date) FILTER (surgical2 = 1) AS surgical_end
    FROM site_sample
    WHERE core = 1
    GROUP BY ALL
)
SELECT placekey, date, state_fips, elective_start, surgical_start,
       if(year(date) = 2019, -7, coalesce(date - elective_start, -7))::INTEGER AS elective_days,
       floor(elective_days / 7)::INTEGER AS elective_weeks,
       if(year(date) = 2019, -7, coalesce(date - surgical_start, -7))::INTEGER AS surgical_days,
       floor(surgical_days / 7)::INTEGER AS surgical_weeks
FROM site_sample JOIN bans USING (placekey)
WHERE core = 1 AND date <= least(elective_end, surgical_end, date)
