WITH weeks AS (
    SELECT unnest(generate_series(DATE '2018-01-01', DATE '2021-01-04', INTERVAL 7 DAY))::DATE AS file_date
), expected AS (
    SELECT unnest(['home_panel_summary', 'normalization']) AS feed, file_date FROM weeks
), delivered AS (
    SELECT source_file, number_devices_residing AS devices FROM home_panel
    UNION ALL
    SELECT source_file, total_devices_seen FROM device_coverage
)
SELECT feed, file_date, count(source_file) > 0 AS present, count(source_file) AS row_count,
       sum(devices)::BIGINT AS devices
FROM expected LEFT JOIN delivered ON source_file = feed || strftime(file_date, '_%Y_%m_%d.csv.gz')
GROUP BY ALL
