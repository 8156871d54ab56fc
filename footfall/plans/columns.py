"""Column groups shared by the panels and samples."""

SITE_DAY_KEYS = ["placekey", "date"]
STATE_DAY_KEYS = ["state_fips", "date"]

WEEKLY_COUNT_COLUMNS = (
    "weekly_visit_counts",
    "weekly_visitor_counts",
    "visitors_dur_1h",
    "visitors_dur_1_4h",
    "visitors_dur_4h",
)
WEEKLY_MEDIAN_COLUMNS = ("distance_from_home", "median_dwell")
SITE_FLOW_COLUMNS = ("in_state", "out_state")
STATE_FLOW_COLUMNS = (
    "within_state_visitors",
    "outof_state_visitors",
    "left_state_visitors",
)
VISIT_COUNT_COLUMNS = ("visitors", *WEEKLY_COUNT_COLUMNS, *SITE_FLOW_COLUMNS)
VISIT_COLUMNS = (
    "visitors",
    *WEEKLY_COUNT_COLUMNS,
    *WEEKLY_MEDIAN_COLUMNS,
    *SITE_FLOW_COLUMNS,
)

CALENDAR_COLUMNS = ("eyear", "eweek", "dow", "year20", "holiday", "cf_date")
POLICY_COLUMNS = (
    "elective_ban",
    "stay_at_home",
    "nonessential",
    "stay_at_home_ne",
    "surgical",
    "surgical2",
    "relative_time_elective",
    "relative_time_stayhome",
)
CASE_RATE_COLUMNS = ("cum_cases_per100k", "new_cases_per100k", "new7_cases_per100k")
SITE_ATTRIBUTE_COLUMNS = (
    "region_code",
    "naics_code",
    "medication_site",
    "surgical_site",
)
COVARIATE_COLUMNS = (
    "rescale",
    "total_visits",
    "unemployment_rate",
    "may_refuse",
    "stance",
)
COHORT_COLUMNS = (
    "elective_start",
    "surgical_start",
    "elective_days",
    "elective_weeks",
    "surgical_days",
    "surgical_weeks",
)
