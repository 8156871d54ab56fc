"""Model specifications. All expressions are Spark SQL strings over the panel's columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from footfall.estimation.families import POISSON, Family
from footfall.estimation.statistics import Statistic


@dataclass(frozen=True)
class Regressor:
    """A numeric term reported under an explicit name."""

    name: str
    expression: str


@dataclass(frozen=True)
class Factor:
    """A categorical variable with one level per combination of ``columns``, in ascending order.

    A row has no level if it fails ``where`` or any of the columns is null. As a term, a factor expands
    to one indicator per level, and the rows without a level are the baseline.
    """

    name: str
    columns: tuple[str, ...]
    where: str = "true"

    @property
    def has_level(self) -> str:
        return " and ".join(
            [f"({self.where})", *(f"({column}) is not null" for column in self.columns)]
        )


@dataclass(frozen=True)
class Lookup:
    """A numeric term that ``value`` computes from the ``keys`` columns, rather than one stored with the rows.

    Models that differ only in lookup terms share one copy of the panel. Each carries a table of all key
    combinations, so the keys must have low cardinality, such as states by days. None denotes a missing value.
    """

    name: str
    keys: tuple[str, ...]
    value: Callable[..., float | None]

    @property
    def factors(self) -> list[Factor]:
        return [Factor(key, (key,)) for key in self.keys]


@dataclass(frozen=True)
class Model:
    """A regression of ``outcome`` on ``terms``, with a fixed effect per entity and per level of ``time``.

    A row is used if it satisfies ``where``, has a positive ``weight``, and has no null or non-finite
    value. Entities, time levels and levels of ``screens`` whose outcomes imply an infinite effect (separation)
    are dropped iteratively until none remain. A term that is collinear with the fixed effects and earlier terms
    is omitted. Standard errors are clustered by ``cluster``. The fit reports ``statistics`` as well as the defaults.
    """

    outcome: str
    terms: tuple[str | Regressor | Lookup | Factor, ...]
    time: Factor
    cluster: Factor
    family: Family = POISSON
    where: str = "true"
    weight: str = "1"
    screens: tuple[Factor, ...] = ()
    statistics: tuple[Statistic, ...] = ()

    @property
    def named_terms(self) -> list[Regressor | Lookup | Factor]:
        return to_named_terms(self.terms)

    @property
    def row_weight(self) -> str:
        """SQL expression giving the weight for rows that satisfy ``where``, and null otherwise."""
        return f"if({self.where}, {self.weight}, null)"

    @property
    def numbers(self) -> list[str]:
        regressors = [
            term.expression for term in self.named_terms if isinstance(term, Regressor)
        ]
        return [self.outcome, self.row_weight, *regressors, *self.statistic_columns]

    @property
    def statistic_columns(self) -> list[str]:
        return [column for statistic in self.statistics for column in statistic.reads]

    @property
    def factors(self) -> list[Factor]:
        factor_terms = [term for term in self.terms if isinstance(term, Factor)]
        lookup_factors = [
            factor
            for term in self.terms
            if isinstance(term, Lookup)
            for factor in term.factors
        ]
        return [self.time, self.cluster, *self.screens, *factor_terms, *lookup_factors]

    def words(self) -> set[str]:
        """Return the tokens in the model's expressions, a superset of the column names it references."""
        expressions = [
            *self.numbers,
            *(
                expr
                for factor in self.factors
                for expr in (*factor.columns, factor.where)
            ),
        ]
        return set(re.findall(r"\w+", " ".join(expressions)))


def to_named_terms(terms: Iterable[str | Regressor | Lookup | Factor]) -> list:
    """Return the terms, wrapping each bare expression in a :class:`Regressor` named after it."""
    return [Regressor(term, term) if isinstance(term, str) else term for term in terms]
