"""User-defined fit statistics. They are aggregated during the fit's final pass, so they need no extra scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from footfall.runtime import register_pickle_by_value


@dataclass(frozen=True)
class FittedBlock:
    """A non-empty batch of fitted rows, stored as arrays and containing only complete entities.

    ``entity`` is the entity index within the block. ``fitted`` is the expected outcome including all fixed
    effects. ``columns`` holds the expressions required by the statistics, with nulls as NaN. A fit with
    user-specified fixed effects has no entities: its blocks hold arbitrary rows, and ``entity`` is None.
    """

    y: np.ndarray
    fitted: np.ndarray
    weight: np.ndarray
    entity: np.ndarray | None
    columns: Mapping[str, np.ndarray]


@dataclass(frozen=True, eq=False)
class Statistic:
    """A scalar aggregate over a fit's estimation sample::

        Statistic("largest_error", lambda block: abs(block.y - block.fitted).max(), merge=np.maximum)
        Statistic("mean_fitted", lambda block: (block.fitted.sum(), len(block.y)), lambda total, n: total / n)

    Tasks call ``measure`` to reduce each block to a small array. ``merge`` combines two such arrays, whose
    lengths may differ, and must be commutative and associative. ``finish`` receives the elements of the final
    array as positional arguments. No entity spans two blocks, so distinct entity counts are additive. ``reads``
    lists the SQL expressions to expose in :attr:`FittedBlock.columns`. ``of_no_rows`` is the result for an
    empty sample.
    """

    name: str
    measure: Callable[[FittedBlock], float | Sequence[float]]
    finish: Callable[..., float | None] = float
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add
    reads: tuple[str, ...] = ()
    of_no_rows: float | None = None

    def value(self, aggregate: PartialAggregate) -> float | None:
        return (
            self.of_no_rows
            if aggregate.cells is None
            else self.finish(*aggregate.cells.tolist())
        )


@dataclass(frozen=True)
class PartialAggregate:
    """A statistic's aggregation buffer. ``cells`` is None until a block is added; ``+`` merges two buffers."""

    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    cells: np.ndarray | None = None

    @classmethod
    def of(cls, statistic: Statistic, block: FittedBlock) -> PartialAggregate:
        return (
            cls(statistic.merge).with_cells(statistic.measure(block))
            if len(block.y)
            else cls(statistic.merge)
        )

    def with_cells(self, values: float | Sequence[float]) -> PartialAggregate:
        """Return a new partial aggregate with ``values`` merged in."""
        values = np.array(values, float, ndmin=1)
        return PartialAggregate(
            self.merge,
            (
                values
                if self.cells is None
                else np.asarray(self.merge(self.cells, values), float)
            ),
        )

    def __add__(self, other: PartialAggregate) -> PartialAggregate:
        return self if other.cells is None else self.with_cells(other.cells)


def get_required_expressions(statistics: Sequence[Statistic]) -> list[str]:
    """Return the deduplicated SQL expressions that the statistics read."""
    return list(
        dict.fromkeys(
            expression for statistic in statistics for expression in statistic.reads
        )
    )


register_pickle_by_value(__name__)
