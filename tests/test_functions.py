import math
from datetime import date, timedelta

import pytest

from footfall.functions import (
    aggregates,
    dates,
    geocodes,
    numeric,
    periods,
    text,
    windows,
)
from footfall.functions.literals import is_in, literal, alias_expressions, recode
from footfall.operators.relational import (
    with_columns,
    with_column_drop_nulls,
    aggregate_by,
)
from footfall.runtime import create_local_dataframe
from tests.support.compare import rows


@pytest.fixture
def evaluate(spark):
    """Provide a function that evaluates an expression of ``x`` for each value and returns {value: result}."""

    def evaluate_expression(expression, data_type, values):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return dict(map(tuple, df.selectExpr("x", expression).collect()))

    return evaluate_expression


def days(start_date, end_date):
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def test_epi_weeks_match_reference_implementation(spark):
    def get_week_start(day):
        return day - timedelta(days=day.isoweekday() % 7)

    def compute_epi_week(day):
        year = max(
            year
            for year in range(day.year - 1, day.year + 2)
            if get_week_start(date(year, 1, 4)) <= day
        )
        week, weekday = divmod((day - get_week_start(date(year, 1, 4))).days, 7)
        return day, year, week + 1, weekday + 1

    date_range = days(date(1990, 1, 1), date(2030, 12, 31))
    df = create_local_dataframe(
        spark, [(day,) for day in date_range], "x date"
    ).selectExpr("x", *alias_expressions(dates.epi_week_columns("x")))
    assert rows(df) == [compute_epi_week(day) for day in date_range]
    assert all(
        dates.epi_week_start(year, week) == get_week_start(day)
        for day, year, week, _ in map(compute_epi_week, date_range)
    )


def test_nearest_month_start_rounds_ties_up(evaluate):
    date_range = days(date(2019, 1, 1), date(2020, 12, 31))
    month_starts = [
        day
        for day in reversed(days(date(2019, 1, 1), date(2021, 1, 1)))
        if day.day == 1
    ]
    expected = {
        day: min(month_starts, key=lambda start: abs(start - day)) for day in date_range
    }
    assert evaluate(dates.nearest_month_start("x"), "date", date_range) == expected
    assert expected[date(2020, 4, 16)] == date(2020, 5, 1)


MARCH_7 = date(2020, 3, 7)
BANDS = [(-6, "low"), (1, "it's middling"), (6, "high")]
CASES = {
    "whole weeks": (
        dates.days_to_weeks("x"),
        "int",
        {-8: -2, -7: -1, -1: -1, 0: 0, 6: 0, 7: 1, None: None},
    ),
    "month first": (
        dates.parse_month_first_date("x"),
        "string",
        dict.fromkeys(["3/7/2020", " 03-07-2020 ", "3/7/20", "3-07/20"], MARCH_7)
        | dict.fromkeys(
            [
                "4/31/2020",
                "2/29/21",
                "0/1/20",
                "3/7/202",
                "2020-03-07",
                "3/7/2020\n",
                "n/a",
                "",
                None,
            ]
        ),
    ),
    "date in name": (
        dates.parse_filename_date("x"),
        "string",
        {
            "a_2020_03_07.csv": MARCH_7,
            "2020_03_07_2021_01_01": MARCH_7,
            "a_2019_02_30_2020_03_07": None,
            "a_2020": None,
        },
    ),
    "date from parts": (
        dates.date_from_parts("2020", "x", "30"),
        "int",
        {1: date(2020, 1, 30), 2: None, 13: None},
    ),
    "count": (
        text.parse_count("x"),
        "string",
        {"1,234 (5.6)": 1234, "12a3": 12, "--": 0, "-5": 0, "": 0, None: 0},
    ),
    "decimal": (
        text.parse_decimal("x"),
        "string",
        {"  4.5 ": 4.5, "-3": -3.0}
        | dict.fromkeys(["-", "1e3", ".5", "5.", "+1", "NaN", "1,000", "1\n", None]),
    ),
    "padding": (
        text.trim_to_null("x"),
        "string",
        {" a b ": "a b", " NA ": None, "na": "na", "  ": None},
    ),
    "footnotes": (
        text.strip_footnotes("x"),
        "string",
        {"Süd, Nord †1": "Süd, Nord", "Été*": "Été", "*A": ""},
    ),
    "tokens": (
        text.contains_any("x", ["_a_", "%"]),
        "string",
        {"x_a_y": True, "xbay": False, "5%": True},
    ),
    "domestic": (
        geocodes.is_domestic("x"),
        "string",
        {"01003": True, "99": True}
        | dict.fromkeys(["1", "1x", "CA:01", " 01", "٠١", ""], False),
    ),
    "in states": (
        geocodes.is_in_states("x"),
        "string",
        {"56999": True, "57": False, "57001": False, "CA:1": False},
    ),
    "band": (
        numeric.bucketize("x", BANDS),
        "int",
        {-7: "low", -6: "low", -5: "it's middling", 6: "high", 7: None, None: None},
    ),
    "strict least": (numeric.strict_least("x", "4"), "int", {2: 2, 9: 4, None: None}),
    "flag": (numeric.flag("x > 0"), "int", {1: 1, 0: 0, None: 0}),
    "no values": (is_in("x", []), "int", {1: False}),
    "recode": (recode("x", {"a": -1}, "0"), "string", {"a": -1, "b": 0, None: 0}),
    "period": (periods.in_period("x", "3", "5"), "int", {2: 0, 3: 1, 4: 1, 5: 0}),
    "period without start": (periods.in_period("x", "null", "5"), "int", {2: 0, 9: 0}),
    "period without end": (periods.in_period("x", "3", "null"), "int", {2: 0, 9: 1}),
    "event time": (
        periods.event_time(literal(MARCH_7), "x"),
        "date",
        {date(2020, 3, 9): -2, MARCH_7: 0, None: -1},
    ),
    "event time after the end": (
        periods.event_time("x", "null", literal(MARCH_7)),
        "date",
        {MARCH_7: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(evaluate, case):
    expression, data_type, expected = CASES[case]
    assert evaluate(expression, data_type, expected) == expected


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        'a"b',
        "back\\slash\\",
        "${spark.master}",
        "line\nbreak",
        "%_\\%",
        -3,
        -1e-300,
        MARCH_7,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_pseudo_log10_is_invertible(evaluate):
    assert evaluate(numeric.pseudo_log10("x"), "double", [0.0, 1e6]) == pytest.approx(
        {0.0: 0.0, 1e6: 6.0}
    )
    round_tripped = evaluate(
        numeric.from_pseudo_log10(numeric.pseudo_log10("x", 3), 3),
        "double",
        [0.5, math.pi, 1e5],
    )
    assert round_tripped == pytest.approx({value: value for value in round_tripped})


def test_interval_value_uses_first_matching_interval(evaluate):
    intervals = ", ".join(
        f"struct({start} as first_date, {end} as last_date, {value} as level)"
        for start, end, value in ((3, 5, 1), (5, 6, 2), (8, 8, "null"), (8, 9, 3))
    )
    actual = evaluate(
        periods.interval_value("x", f"array(null, {intervals})", "level"),
        "int",
        range(2, 11),
    )
    assert actual == {2: 0, 3: 1, 4: 1, 5: 1, 6: 2, 7: 0, 8: 0, 9: 3, 10: 0}


def test_aggregates_propagate_nulls(spark):
    groups = {
        "full": [(10, 2), (40, 1)],
        "null of no weight": [(10, 2), (None, 0)],
        "null value": [(10, 2), (None, 1)],
        "null weight": [(10, 2), (40, None)],
        "weightless": [(10, 0)],
    }
    df = create_local_dataframe(
        spark,
        [(name, *row) for name, group in groups.items() for row in group],
        "name string, x int, w int",
    )
    result_df = aggregate_by(
        df,
        ["name"],
        total=aggregates.strict_sum("x"),
        mean=aggregates.weighted_mean("x", "w"),
        lenient=aggregates.weighted_mean("x", "w", skip_nulls=True),
    )
    assert rows(result_df) == [
        ("full", 50, 20.0, 20.0),
        ("null of no weight", None, 10.0, 10.0),
        ("null value", None, None, 10.0),
        ("null weight", 50, None, 10.0),
        ("weightless", 10, None, None),
    ]


def test_window_functions_are_partitioned_by_key(spark):
    records = [
        ("a", 2019, 2),
        ("a", 2020, None),
        ("a", 2021, 4),
        ("a", 2022, 8),
        ("b", 2019, 100),
        ("c", 2020, 5),
    ]
    result_df = with_columns(
        create_local_dataframe(spark, records, "key string, date int, x int"),
        smooth=windows.trailing_mean("x", ["key"], 3),
        gap=windows.year_over_year("x", ["key"], "date", 2019, 2020),
    )
    assert [row[3:] for row in rows(result_df)] == [
        (2, 0),
        (2, None),
        (3, 2),
        (6, 6),
        (100, None),
        (5, None),
    ]


def test_with_column_drop_nulls_evaluates_expression_once(spark):
    df = with_column_drop_nulls(
        spark.range(12),
        "digit",
        "try_cast(regexp_extract(string(id), '^1(.)', 1) as int)",
    )
    assert rows(df) == [(10, 0), (11, 1)]
    assert (
        df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 1
    )
