-- uses: state_codes, epi_days
SELECT state_fips, date, eyear, eweek, dow,
       max(total_visits) AS total_visits, max(total_devices_seen) AS total_devices_seen
FROM device_coverage
JOIN state_codes ON postal = upper(region_code)
JOIN epi_days ON year(date) = cal_year AND month(date) = cal_month AND day(date) = cal_day
WHERE iso_country_code = 'US' AND state_fips < '57'
  AND try_strptime(regexp_extract(source_file, '[0-9]{4}_[0-9]{2}_[0-9]{2}'), '%Y_%m_%d')::DATE
      BETWEEN '2018-01-01' AND '2021-01-04'
GROUP BY ALL
