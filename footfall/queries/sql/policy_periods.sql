-- uses: state_codes
WITH typed AS (
    SELECT state_fips, bound,
           regexp_extract(trim(text, ' '), '^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{2}|[0-9]{4})$',
                              ['m', 'd', 'y']) AS part
    FROM (SELECT * FROM state_policies JOIN state_codes USING (state_name))
    UNPIVOT INCLUDE NULLS (text FOR bound IN (COLUMNS('_(start|end)$')))
), parsed AS (
    SELECT state_fips, bound,
           try_cast(if(length(part.y) = 2, '20', '') || part.y || '-' || part.m || '-' || part.d AS DATE) AS date
    FROM typed
)
SELECT state_fips,
       max(date) FILTER (bound = 'elective_start') AS elective_start,
       max(date) FILTER (bound = 'elective_end') AS elective_end,
       max(date) FILTER (bound = 'stay_home_start') AS stay_home_start,
       max(date) FILTER (bound = 'stay_home_end') AS stay_home_end,
       max(date) FILTER (bound = 'nonessential_start') AS nonessential_start,
       max(date) FILTER (bound = 'nonessential_end') AS nonessential_end
FROM parsed
GROUP BY ALL
