"""Tests of the study's datasets on small inputs with hand-computed expected results."""

from datetime import date

from footfall.operators.relational import with_columns
from footfall.plans import flows, policy, samples
from footfall.plans.columns import POLICY_COLUMNS, CASE_RATE_COLUMNS, VISIT_COLUMNS
from footfall.runtime import create_local_dataframe
from footfall.sources.schemas import format_schema_fields
from tests.support.compare import rows


def test_policy_calendar(spark):
    start, end = date(2020, 3, 17), date(2020, 3, 19)
    bans = [
        {
            "coding": "surgical2",
            "first_date": date(2020, 3, 18),
            "last_date": end,
            "in_force": 1,
        }
    ]
    intervals_field = "ban_intervals array<struct<coding: string, first_date: date, last_date: date, in_force: int>>"
    schema = f"state_fips string, {format_schema_fields(policy.PERIOD_COLUMNS, 'date')}, {intervals_field}"
    periods = create_local_dataframe(
        spark, [("01", start, end, None, None, end, None, bans)], schema
    )
    dates = create_local_dataframe(
        spark,
        zip([date(2019, 3, 20), *(date(2020, 3, day) for day in range(16, 20))]),
        "date date",
    )
    columns = (
        "holiday",
        "elective_ban",
        "surgical",
        "surgical2",
        "stay_at_home_ne",
        "relative_time_elective",
    )
    assert [
        row[1:]
        for row in rows(policy.policy_calendar(periods, dates).select("date", *columns))
    ] == [
        (0, 0, 0, 0, 0, 1),
        (1, 0, 0, 0, 0, -1),
        (0, 1, 0, 0, 0, 0),
        (0, 1, 0, 1, 0, 1),
        (0, 0, 0, 0, 1, None),
    ]


def test_state_flows_balance_inflows_and_outflows(spark):
    tracts = {"01": "01001000100", "02": "02001000100", "abroad": "CA:12345678"}
    counts = [
        ("a", "01", 5),
        ("a", "02", 3),
        ("a", "02", 3),
        ("a", "abroad", 9),
        ("b", "01", 4),
        ("unlisted", "01", 7),
    ]
    visits = [
        (site, tracts[origin], count, date(2020, 3, 2))
        for site, origin, count in counts
    ]
    visits = create_local_dataframe(
        spark,
        visits,
        "placekey string, origin_census_tract string, visitor_count long, date date",
    )
    roster = create_local_dataframe(
        spark, [("a", "01"), ("b", "02")], "placekey string, state_fips string"
    )
    result_df = flows.state_flows(flows.origin_state_flows(visits), roster)
    columns = (
        "state_fips",
        "within_state_visitors",
        "outof_state_visitors",
        "left_state_visitors",
    )
    assert rows(result_df.select(*columns)) == [("01", 5, 6, 4), ("02", 0, 4, 6)]


def test_site_sample(spark):
    # Mondays of weeks 5, 10 and 23, and a Saturday of week 10.
    early = date(2020, 1, 27)
    core = date(2020, 3, 2)
    late = date(2020, 6, 1)
    weekend = date(2020, 3, 7)
    site_days = [
        ("a", early, 1, 1),
        ("a", core, 2, 9),
        ("a", weekend, 3, None),
        ("a", late, 4, 0),
        ("b", core, 5, 6),
    ]
    panel = create_local_dataframe(
        spark,
        site_days,
        "placekey string, date date, visitors long, weekly_visit_counts long",
    )
    placeholders = {
        name: "0"
        for name in (
            *VISIT_COLUMNS,
            *POLICY_COLUMNS,
            *CASE_RATE_COLUMNS,
            "pop",
            "surgical_site",
        )
        if name not in panel.columns
    }
    dates = panel.select("date").distinct()
    panel = with_columns(
        panel.join(policy.build_epi_calendar(dates).drop("month_start"), "date"),
        **placeholders,
    )
    scale_factors = with_columns(
        dates, state_fips="'01'", rescale="10d", total_visits="1L"
    )
    strata = with_columns(
        spark.range(1), state_fips="'01'", may_refuse="0", stance_band="''", stance="''"
    )
    rates = [("01001", date(2020, month, 1), float(month)) for month in range(1, 8)]
    rates = create_local_dataframe(
        spark, rates, "area_fips string, month_start date, unemployment_rate double"
    )
    sample_df = samples.build_site_sample(
        with_columns(panel, state_fips="'01'", county_fips="'01001'"),
        scale_factors,
        strata,
        rates,
    )
    columns = (
        "visitors",
        "unemployment_rate",
        "n_days",
        "interpolated",
        "max_interpolated",
        "balanced",
        "core",
    )
    assert rows(
        samples.balance_sites(sample_df).select("placekey", "date", *columns)
    ) == [
        ("a", core, 20, 3, 2, 0, 1, 1, 1),
        ("a", late, 40, 6, 2, 1, 1, 1, 0),
        ("b", core, 50, 3, 1, 0, 0, 0, 0),
    ]
