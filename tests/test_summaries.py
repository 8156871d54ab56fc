import math

import numpy as np
import pytest
from footfall.plans.monitoring import (
    PERCENTILES,
    QUANTILE_MEASURES,
    estimate_catchment_sizes,
)
from footfall.queries.feeds import approx_catchment_sizes, approx_weekly_quantiles
from tests.support.compare import rows


def rank_error(values, value, percentile):
    """Return the distance between the percentile's target rank and the nearest rank of ``value``."""
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    assert min_rank <= max_rank, "the quantile is not one of the values"
    target_rank = len(values) * percentile / 100
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_weekly_quantiles_are_close_to_exact_ranks(spark, data_dir, expected):
    measure_exprs = ", ".join(f"{name}::DOUBLE AS {name}" for name in QUANTILE_MEASURES)
    unpivot_sql = f"UNPIVOT (SELECT start_date, {measure_exprs} FROM weekly_patterns) ON COLUMNS(* EXCLUDE start_date)"
    groups = expected.database.sql(
        f"SELECT start_date, name, list(value) FROM ({unpivot_sql}) GROUP BY ALL"
    ).fetchall()
    values_by_group = {
        (week, measure): np.array(values) for week, measure, values in groups
    }
    actual_rows = rows(approx_weekly_quantiles(spark, data_dir))
    assert [row[:3] for row in actual_rows] == [
        (*key, percentile)
        for key in sorted(values_by_group)
        for percentile in PERCENTILES
    ]
    for week, measure, percentile, n, value in actual_rows:
        assert n == len(values_by_group[week, measure])
        assert (
            rank_error(values_by_group[week, measure], value, percentile)
            <= 0.005 * n + 1
        )


def test_catchment_sizes_are_close_to_exact_counts(spark, data_dir, expected):
    exact_counts = expected.database.sql(
        """SELECT placekey, regexp_extract(source_file, '_(tract|cbgs)_', 1), count(*), count(DISTINCT origin_code)
        FROM origin_flows WHERE regexp_matches(origin_code, '^[0-9]{2}') GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    expected_rows = [
        (*row, pytest.approx(origin_count, rel=0.05, abs=2))
        for *row, origin_count in exact_counts
    ]
    assert rows(approx_catchment_sizes(spark, data_dir)) == expected_rows


def test_large_catchment_estimates_ignore_duplicates_and_row_order(spark):
    flows_df = spark.range(1, 2**17, numPartitions=1).selectExpr(
        "string(length(bin(id))) as placekey",
        "lpad(id, 11, '0') as origin_code",
        "'a_tract_b' as source_file",
    )
    baseline = dict(
        rows(estimate_catchment_sizes(flows_df).select("placekey", "origins"))
    )
    assert baseline == {
        str(bits): pytest.approx(2 ** (bits - 1), rel=0.05) for bits in range(1, 18)
    }
    assert (
        dict(
            rows(
                estimate_catchment_sizes(
                    flows_df.union(flows_df).repartition(5)
                ).select("placekey", "origins")
            )
        )
        == baseline
    )
