"""Build a copy of the input tables with edge cases injected. All added rows are synthetic."""

import duckdb

from footfall.sources.tables import SCHEMAS

EDGE_CASE_SQL = r"""
-- Conflicting rows of a site, a site without a place, and free text that is hard on CSV.
INSERT INTO facilities
    SELECT * REPLACE ((SELECT min(postal) FROM counties) AS region_code, 'No' AS offers_surgical, 622310 AS naics_code)
    FROM facilities WHERE hash(placekey) % 29 = 0;
INSERT INTO facilities VALUES
    ('nowhere', NULL, (SELECT max(postal) FROM counties), 621111, 'Provides', 'NA', '', e'a "b", \\" c\r\nd\re\n '),
    ('', ' NA', NULL, NULL, '"', '""', '#', '\');
UPDATE facilities SET offers_medication = NULL, offers_surgical = NULL WHERE hash(placekey) % 31 = 1;

UPDATE places SET latitude = NULL WHERE hash(placekey) % 53 = 0;

-- Restated months with values past their end, months that do not start on the 1st, and an empty row.
INSERT INTO monthly_patterns
    SELECT * REPLACE (900 AS visits_by_day30, 0 AS visits_by_day29, NULL AS visits_by_day3, NULL AS raw_visit_counts)
    FROM monthly_patterns WHERE hash(placekey, start_date) % 37 = 0;
INSERT INTO monthly_patterns
    SELECT * REPLACE (start_date - 11 AS start_date) FROM monthly_patterns WHERE hash(placekey, start_date) % 101 = 1;
INSERT INTO monthly_patterns BY NAME
    SELECT min(placekey) AS placekey, DATE '2016-01-01' AS start_date,
           'monthly_patterns_2018_01_01.csv.gz' AS source_file
    FROM facilities WHERE placekey <> '';

-- Restated weeks, weeks without visits, and a week that starts on a Wednesday.
INSERT INTO weekly_patterns
    SELECT * REPLACE (NULL AS median_dwell, visitors_dur_5_10 + 7 AS visitors_dur_5_10, 0 AS visitors_dur_lt5)
    FROM weekly_patterns WHERE hash(placekey, start_date) % 41 = 0;
UPDATE weekly_patterns SET raw_visit_counts = NULL, raw_visitor_counts = 0 WHERE hash(placekey, start_date) % 97 = 2;
INSERT INTO weekly_patterns
    SELECT * REPLACE (start_date + 2 AS start_date) FROM weekly_patterns WHERE start_date = '2019-03-11';

-- Repeated and null flows, origins that only look like codes, and file names without a real date.
INSERT INTO origin_flows SELECT * FROM origin_flows WHERE hash(placekey, origin_code, source_file) % 43 = 0;
UPDATE origin_flows SET visitor_count = NULL WHERE hash(placekey, origin_code, source_file) % 89 = 1;
INSERT INTO origin_flows
    SELECT * REPLACE (unnest(['1', '1x003', '٠١003', ' 01003', e'01\n003', '99']) AS origin_code)
    FROM origin_flows WHERE hash(placekey, origin_code, source_file) % 4999 = 2;
INSERT INTO origin_flows
    SELECT * REPLACE ('weekly_tract_2019_02_30.csv.gz' AS source_file)
    FROM origin_flows WHERE source_file = 'weekly_tract_2019_02_25.csv.gz';

UPDATE home_panel SET number_devices_residing = NULL WHERE hash(census_block_group, source_file) % 47 = 0;
UPDATE home_panel SET iso_country_code = NULL WHERE hash(census_block_group, source_file) % 47 = 1;
INSERT INTO home_panel SELECT * FROM home_panel WHERE hash(census_block_group, source_file) % 47 = 2;

UPDATE device_coverage SET total_devices_seen = NULL WHERE hash(region_code, cal_day, source_file) % 211 = 0;
UPDATE device_coverage SET total_visits = 0 WHERE hash(region_code, cal_day, source_file) % 211 = 1;

UPDATE county_cases SET d2020_04_01 = NULL WHERE hash(county_fips) % 13 = 0;

UPDATE state_policies
SET ban_intervals = [
    NULL,
    {'coding': 'surgical2', 'first_date': DATE '2020-04-02', 'last_date': DATE '2020-04-03', 'in_force': NULL},
    {'coding': 'surgical', 'first_date': NULL, 'last_date': DATE '2020-05-01', 'in_force': 1}
] || ban_intervals
WHERE len(ban_intervals) > 2;

UPDATE labor_series SET obs_value = '1e1' WHERE hash(series_id, obs_year, period_code) % 401 = 0;
UPDATE labor_series SET footnote_codes = '"P', area_type_code = ' ' || area_type_code WHERE hash(series_id) % 17 = 0;
"""


def write_edge_case_tables(source_dir, target_dir):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE TABLE {table} AS FROM '{source_dir}/{table}.parquet'")
        conn.execute(EDGE_CASE_SQL)
        for table in SCHEMAS:
            conn.execute(f"COPY {table} TO '{target_dir}/{table}.parquet'")
