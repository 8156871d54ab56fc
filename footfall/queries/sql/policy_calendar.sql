-- uses: policy_periods, epi_calendar
WITH days AS (
    SELECT *, unnest((SELECT list(date) FROM epi_calendar)) AS date FROM policy_periods
), intervals AS (
    SELECT state_fips, unnest(ban_intervals) AS ban, generate_subscripts(ban_intervals, 1) AS priority
    FROM state_policies JOIN state_codes USING (state_name)
), bans AS (
    SELECT state_fips, date,
           arg_min(coalesce(ban.in_force, 0), priority) FILTER (ban.coding = 'surgical') AS first_coding,
           arg_min(coalesce(ban.in_force, 0), priority) FILTER (ban.coding = 'surgical2') AS second_coding
    FROM days JOIN intervals USING (state_fips)
    WHERE date BETWEEN ban.first_date AND ban.last_date
    GROUP BY ALL
), flagged AS (
    SELECT *,
           CASE WHEN date >= elective_end THEN 0 WHEN date >= elective_start THEN 1 ELSE 0 END AS elective_ban,
           CASE WHEN date >= stay_home_end THEN 0 WHEN date >= stay_home_start THEN 1 ELSE 0 END AS stay_at_home,
           CASE WHEN date >= nonessential_end THEN 0 WHEN date >= nonessential_start THEN 1 ELSE 0 END AS nonessential,
           greatest(stay_at_home, nonessential) AS stay_at_home_ne
    FROM days JOIN epi_calendar USING (date) LEFT JOIN bans USING (state_fips, date)
)
SELECT state_fips, date, eyear, eweek, dow, year20, holiday, cf_date,
       elective_ban, stay_at_home, nonessential, stay_at_home_ne,
       elective_ban * coalesce(first_coding, 0) AS surgical,
       elective_ban * coalesce(second_coding, 0) AS surgical2,
       CASE WHEN cf_date >= elective_end THEN NULL
            WHEN elective_start IS NULL THEN -1
            ELSE cf_date - elective_start END::INTEGER AS relative_time_elective,
       coalesce(cf_date - min(date) FILTER (stay_at_home_ne = 1) OVER (PARTITION BY state_fips), -1)::INTEGER
           AS relative_time_stayhome
FROM flagged
