import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from footfall.operators.cohorts import with_cohort_time
from footfall.operators.reshape import explode_over_axis, explode_runs, pivot_wide
from footfall.operators.series import (
    get_daily_value,
    merge_runs,
    pack_daily_series,
    pack_period_series,
    get_period_dates,
    get_period_value,
    get_run_dates,
    explode_series,
)
from footfall.runtime import create_local_dataframe
from tests.support.compare import rows

RUNS_SCHEMA = "site string, date date, cells array<bigint>"


def day(offset):
    """Return 1969-11-01 plus ``offset`` days, so test dates span the Unix epoch, where block indices change sign."""
    return date(1969, 11, 1) + timedelta(days=offset)


def fill_gaps(runs_df):
    daily_df = explode_series(
        pack_daily_series(runs_df, "site", "visits"), "visits", get_run_dates(runs_df)
    )
    return daily_df.selectExpr(
        "site", "date", f"coalesce({get_daily_value('visits')}, 0) as visits"
    )


def fill_gaps_by_brute_force(runs):
    visits_by_site = defaultdict(dict)
    for site, start_date, cells in runs:
        for offset, visits in enumerate(cells or []):
            if visits is not None:
                visit_date = start_date + timedelta(days=offset)
                visits_by_site[site][visit_date] = max(
                    visits, visits_by_site[site].get(visit_date, 0)
                )
    observed_dates = {
        visit_date
        for daily_visits in visits_by_site.values()
        for visit_date in daily_visits
    }
    return sorted(
        (site, visit_date, daily_visits.get(visit_date, 0))
        for site, daily_visits in visits_by_site.items()
        for visit_date in observed_dates
        if min(daily_visits) <= visit_date <= max(daily_visits)
    )


@pytest.fixture(scope="module")
def random_runs():
    rng = random.Random(7)
    sites = ["hot"] * 10 + [f"site {i}" for i in range(20)]
    runs = [
        (
            rng.choice(sites),
            day(rng.randrange(900)),
            rng.choices([None, None, 0, 3, 2**40], k=rng.choice([1, 31, 70])),
        )
        for _ in range(70)
    ]
    return [
        *runs,
        *runs[:9],
        ("blank", day(5), [None, None]),
        ("empty", day(61), []),
        ("null", day(5), None),
    ]


def test_gap_filling_skips_dates_missing_from_all_sites(spark):
    runs_df = create_local_dataframe(
        spark, [("a", day(1), [5]), ("a", day(4), [6]), ("b", day(2), [7])], RUNS_SCHEMA
    )
    assert rows(fill_gaps(runs_df)) == [
        ("a", day(1), 5),
        ("a", day(2), 0),
        ("a", day(4), 6),
        ("b", day(2), 7),
    ]


def test_gap_filling_matches_brute_force_and_is_idempotent(spark, random_runs):
    runs_df = create_local_dataframe(spark, random_runs, RUNS_SCHEMA)
    expected = fill_gaps_by_brute_force(random_runs)
    assert rows(fill_gaps(runs_df)) == expected
    assert rows(fill_gaps(merge_runs(runs_df, "site"))) == expected
    assert (
        rows(
            fill_gaps(
                create_local_dataframe(
                    spark,
                    [
                        (site, visit_date, [visits])
                        for site, visit_date, visits in expected
                    ],
                    RUNS_SCHEMA,
                )
            )
        )
        == expected
    )


def test_gap_filling_handles_empty_input(spark):
    assert rows(fill_gaps(create_local_dataframe(spark, [], RUNS_SCHEMA))) == []


def test_date_filter_preserves_series_bounds(spark):
    weekly_rows = [
        ("a", 0, 1),
        ("a", 28, 2),
        ("b", 7, 3),
        ("b", 7, 4),
        ("b", 14, None),
        ("c", 14, 5),
        ("d", 0, 6),
    ]
    df = create_local_dataframe(
        spark,
        [(site, day(offset), x) for site, offset, x in weekly_rows],
        "site string, date date, x int",
    )
    date_filter = f"date between '{day(7)}' and '{day(21)}'"
    series_df = pack_period_series(df, "site", "weekly", {"x": "max(x)"}, date_filter)
    result_df = explode_series(
        series_df, "weekly", get_period_dates(series_df, "weekly").where(date_filter)
    )
    assert rows(
        result_df.selectExpr("site", "date", get_period_value("weekly", "x", gap="0"))
    ) == [
        ("a", day(7), 0),
        ("a", day(14), 0),
        ("b", day(7), 4),
        ("b", day(14), 0),
        ("c", day(14), 5),
    ]


def test_explode_runs_keeps_zeros_and_drops_nulls(spark):
    runs_df = create_local_dataframe(
        spark, [("a", day(0), [5, 0, None, 2])], RUNS_SCHEMA
    )
    assert rows(explode_runs(runs_df, "visits")) == [
        ("a", day(0), 5),
        ("a", day(1), 0),
        ("a", day(3), 2),
    ]


def test_explode_over_axis_and_pivot_wide(spark):
    grid_df = explode_over_axis(
        spark.range(2), create_local_dataframe(spark, [(2019,), (2020,)], "year int")
    )
    assert rows(grid_df) == [(0, 2019), (0, 2020), (1, 2019), (1, 2020)]
    wide_df = pivot_wide(
        grid_df.selectExpr("*", "id + year as x"), ["id"], "year", [2018, 2019], ["x"]
    )
    assert (wide_df.columns, rows(wide_df)) == (
        ["id", "x_2018", "x_2019"],
        [(0, None, 2019), (1, None, 2020)],
    )


def test_cohort_time_flags_rows_before_first_repeal(spark):
    treated_rows = [
        (date(2019, 3, 20), 0, 0),
        (date(2020, 3, 2), 0, 0),
        (date(2020, 3, 10), 1, 1),
        (date(2020, 3, 17), 1, 0),
    ]
    panel_rows = [
        *(("treated", *row) for row in treated_rows),
        ("untreated", date(2020, 3, 17), 0, 0),
    ]
    df = create_local_dataframe(
        spark, panel_rows, "site string, date date, general int, special int"
    )
    result_df = with_cohort_time(
        df, ["site"], {"a": "general", "b": "special"}, base_year=2019, untreated_day=-7
    )
    assert [
        row[2:]
        for row in rows(
            result_df.select("site", "date", "a_days", "a_weeks", "before_repeal")
        )
    ] == [
        (-7, -1, True),
        (-8, -2, True),
        (0, 0, True),
        (7, 1, False),
        (-7, -1, True),
    ]
