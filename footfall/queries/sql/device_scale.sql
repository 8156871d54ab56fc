-- uses: coverage_table, state_day_panel
SELECT state_fips, date, pop, total_visits, total_devices_seen, pop / nullif(total_devices_seen, 0) AS rescale
FROM coverage_table JOIN state_day_panel USING (state_fips, date)
