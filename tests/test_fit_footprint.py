"""Test estimator memory usage and reuse of computation across fits."""

from unittest.mock import Mock

import numpy as np
import pytest

from footfall.estimation import (
    LEAST_SQUARES,
    POISSON,
    PROBIT,
    Factor,
    MultiwayModel,
    fit_multiway,
    multiway,
    sums,
)
from footfall.estimation.cells import fit_cells
from footfall.estimation.model import Model
from footfall.estimation.panel import DEFAULT_STRATUM, EntityPanel, BlockRequest
from footfall.runtime import materialize

SITE, DAY, STATE = (Factor(name, (name,)) for name in ("site", "day", "state"))


@pytest.fixture(scope="module")
def days(spark):
    keys = "id div 20 as site", "id % 20 as day", "id div 20 % 6 as state"
    values = "sin(id) as x", "cos(id * id) as z", "pmod(hash(id), 9) as y"
    return materialize(spark.range(6000).selectExpr(*keys, *values))


def test_smaller_blocks_reduce_payload_size_without_changing_fit(days, monkeypatch):
    model = MultiwayModel("y", ("x",), (SITE, DAY), STATE, LEAST_SQUARES)
    sizes = []

    class LevelExchangeSpy(multiway.LevelExchange):
        def __exit__(self, *exc_info):
            sizes.append(self._blocks.selectExpr("max(length(payload))").first()[0])
            super().__exit__(*exc_info)

    monkeypatch.setattr(multiway, "LevelExchange", LevelExchangeSpy)
    expected = fit_multiway(days, model, partitions=2).terms["x"]
    monkeypatch.setattr(multiway, "USUAL_BLOCK_ROWS", 600)
    actual = fit_multiway(days, model, partitions=2).terms["x"]
    assert (actual.estimate, actual.std_error) == pytest.approx(
        (expected.estimate, expected.std_error), rel=1e-9
    )
    assert 3 * sizes[1] < sizes[0]


def make_small_block():
    """Build a block of three entities: one always positive, one mixed with a missing term, and one always zero."""
    y = [1, 2, 3, 0, 4, 0, 0, 0, 0]
    x = [1, 5, 2, 7, 3, np.nan, 4, 9, 8]
    codes = np.array([[0, 1, 2] * 3, [0, 0, 0, 1, 1, 1, 0, 0, sums.NO_LEVEL]], np.int32)
    return sums.Block(
        np.repeat(np.arange(3, dtype=np.int32), 3),
        np.array([y, [1] * 9, x], float),
        codes,
    )


def make_small_design(family, source=2):
    return sums.Design(family, 0, 1, 0, 1, (), {3: source}, {0: 0}, 4, (3, 2))


def test_row_selection_is_reused_only_for_matching_samples():
    block = make_small_block()
    assert (
        sums.DesignRows(block, make_small_design(POISSON)).positions
        is sums.DesignRows(block, make_small_design(POISSON)).positions
    )
    for family, positions in (
        (POISSON, [0, 1, 2, 3, 4]),
        (PROBIT, [3, 4]),
        (LEAST_SQUARES, [0, 1, 2, 3, 4, 6, 7]),
    ):
        shared, fresh = (
            sums.DesignRows(input_block, make_small_design(family))
            for input_block in (block, make_small_block())
        )
        assert shared.positions.tolist() == positions
        assert all(
            np.array_equal(getattr(shared, name), getattr(fresh, name))
            for name in ("x", "y", "ones", "entity")
        )


@pytest.fixture(scope="module")
def many_days(spark):
    """Return a skewed panel with 90% of the sites in one state."""
    keys = (
        "id div 20 as site",
        "id % 20 as day",
        "greatest(id div 20 % 20 - 17, 0) as state",
    )
    return materialize(
        spark.range(200_000).selectExpr(*keys, "sin(id) as x", "pmod(hash(id), 9) as y")
    )


def test_large_group_is_serialized_in_separate_blocks(many_days, monkeypatch):
    original_per_stratum = EntityPanel.per_stratum
    sizes = []

    def record_block_sizes(*args, **kwargs):
        blocks_df = materialize(original_per_stratum(*args, **kwargs))
        sizes.extend(
            size for (size,) in blocks_df.selectExpr("length(_blocks)").collect()
        )
        return blocks_df

    monkeypatch.setattr(EntityPanel, "per_stratum", record_block_sizes)
    last_day = Factor("cell", ("day",), "state = 0 and day = 19")
    fit, cells = fit_cells(
        many_days,
        "site",
        Model("y", ("x",), DAY, STATE),
        ["state"],
        last_day,
        partitions=1,
    )
    assert (fit.converged, fit.n_obs, fit.entities, cells.first().cell_rows) == (
        True,
        200_000,
        10_000,
        9000,
    )
    assert 4 * max(sizes) < sum(sizes)


def test_lookup_tables_with_same_factors_compute_indices_once(monkeypatch):
    block = make_small_block()
    ravel_spy = Mock(wraps=np.ravel_multi_index)
    monkeypatch.setattr(np, "ravel_multi_index", ravel_spy)
    for offset in range(3):
        cells = np.pad(
            np.arange(6.0).reshape(3, 2) + offset, (0, 1), constant_values=np.nan
        )
        expected = np.array([0, 2, 4, 1, 3, 5, 0, 2, np.nan]) + offset
        assert np.array_equal(
            block.values(sums.LookupTable((0, 1), cells)), expected, equal_nan=True
        )
    assert ravel_spy.call_count == 1


def test_aggregation_sends_blocks_to_python_in_small_batches(many_days, monkeypatch):
    def compute_max_batch_share(batches, **_):
        import pyarrow as pa

        sizes = [float(batch.nbytes) for batch in batches]
        zero = pa.array([0], pa.int32())
        yield pa.record_batch(
            {
                "request": zero,
                "name": ["share"],
                "start": zero,
                "cells": [[max(sizes) / sum(sizes)]],
            }
        )

    monkeypatch.setattr(
        "footfall.estimation.panel._partition_sums", compute_max_batch_share
    )
    model = Model("y", tuple(f"pow(x, {power})" for power in range(1, 8)), DAY, STATE)
    with EntityPanel(many_days, "site", [model], partitions=1) as panel:
        (result,) = panel.add_up(
            [BlockRequest(DEFAULT_STRATUM, lambda block: {"share": np.zeros(())})]
        )
    assert 0 < result["share"] < 0.5
