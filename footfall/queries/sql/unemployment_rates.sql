WITH coded AS (
    SELECT if(trim(area_type_code, ' ') = 'F', 5, 2) AS digits, substr(trim(area_code, ' '), 3, digits) AS area_fips,
           obs_year, trim(period_code, ' ') AS period, trim(obs_value, ' ') AS number
    FROM labor_series
    WHERE trim(measure_code, ' ') = '03' AND trim(area_type_code, ' ') IN ('F', 'A')
)
SELECT area_fips, make_date(obs_year, period[2:]::INTEGER, 1) AS month_start,
       if(digits = 5, 'county', 'state') AS area_level,
       max(try_cast(number AS DOUBLE)) FILTER (regexp_full_match(number, '-?[0-9]+(\.[0-9]+)?')) AS unemployment_rate
FROM coded
WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')
  AND regexp_full_match(area_fips, '[0-9]+') AND length(area_fips) = digits AND left(area_fips, 2) < '57'
GROUP BY ALL
