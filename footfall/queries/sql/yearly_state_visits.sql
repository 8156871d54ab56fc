-- uses: site_day_panel
WITH yearly AS (
    SELECT state_fips, eyear, sum(visitors)::BIGINT AS total,
           if(min(surgical_site + medication_site) > 0, sum(visitors * surgical_site), NULL)::BIGINT AS surgical
    FROM site_day_panel
    GROUP BY ALL
)
SELECT state_fips,
       max(total) FILTER (eyear = 2018) AS visitors_2018,
       max(total) FILTER (eyear = 2019) AS visitors_2019,
       max(total) FILTER (eyear = 2020) AS visitors_2020,
       max(surgical) FILTER (eyear = 2018) AS surgical_visitors_2018,
       max(surgical) FILTER (eyear = 2019) AS surgical_visitors_2019,
       max(surgical) FILTER (eyear = 2020) AS surgical_visitors_2020,
       max(total - surgical) FILTER (eyear = 2018) AS medication_visitors_2018,
       max(total - surgical) FILTER (eyear = 2019) AS medication_visitors_2019,
       max(total - surgical) FILTER (eyear = 2020) AS medication_visitors_2020
FROM yearly
GROUP BY ALL
