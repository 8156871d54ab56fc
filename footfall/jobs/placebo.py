"""Placebo test of the main estimate: check whether other states' ban calendars yield an equally significant effect."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.estimation import Fit, Lookup, Model, fit_models, usable_rows
from footfall.operators.relational import aggregate_by
from footfall.plans import models
from footfall.plans.columns import STATE_DAY_KEYS
from footfall.plans.estimates import BAN_TERMS, EVENT_ZERO_TOLERANCE, zero_if_negligible
from footfall.plans.samples import filter_core_rows
from footfall.runtime import create_local_dataframe, materialize
from footfall.settings import DEFAULT_SETTINGS, Settings
from footfall.sources.store import CsvDataset
from footfall.study import Study

PLACEBOS = CsvDataset(
    "placebo_effects",
    "shift int, estimate double, std_error double, z double, p_value double, treated_rows bigint, "
    "rank int, converged boolean",
)
# Test statistics within this factor of each other count as ties, since two shifts can assign identical calendars.
TIE_THRESHOLD = 0.999999

_TESTED_TERM = "elective_ban"


def run_placebos(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run :func:`estimate_placebo_effects` on the input tables, write the result to ``output_dir`` and return it."""
    study = Study.of_window(spark, input_dir, settings).storing("policy_calendar")
    (model,) = models.DAILY_VISITS.models.values()
    sample = study.sample_for([models.DAILY_VISITS])
    effects_df = estimate_placebo_effects(
        sample, study.policy_calendar, models.with_clustered_errors(model, settings)
    )
    PLACEBOS.write(effects_df.coalesce(1), output_dir)
    return PLACEBOS.read(spark, output_dir)


def estimate_placebo_effects(
    sample: DataFrame, calendar: DataFrame, model: Model
) -> DataFrame:
    """Refit ``model`` once per ``shift``, assigning each state the bans of the state ``shift`` positions after it.

    The states in the estimation sample are sorted ascending and shifted cyclically, so shift 0 is the actual fit.
    Each output row has the elective ban estimate and the number of treated rows under that shift. ``rank`` is the
    number of shifts with an absolute z-score at least as large, and ``p_value`` is their proportion. Shifts without
    a z-score are excluded from both.

    All shifts share one copy of the panel and every scan of it. They differ only in a state-by-day lookup table.
    """
    core_df = filter_core_rows(sample)
    core_df = materialize(usable_rows(core_df, models.SITE, [model], core_df.columns))
    counts_df = aggregate_by(core_df, STATE_DAY_KEYS, size="count(*)")
    state_days = (
        calendar.join(counts_df, "date", "left_semi")
        .select(*STATE_DAY_KEYS, *BAN_TERMS)
        .join(counts_df, STATE_DAY_KEYS, "left")
    )
    state_days = {(row.state_fips, row.date): row for row in state_days.collect()}
    observed_days = [row for row in state_days.values() if row.size]
    states = sorted({row.state_fips for row in observed_days})
    donors_by_shift = [
        dict(zip(states, states[shift:] + states[:shift]))
        for shift in range(len(states))
    ]

    def get_shifted_ban(term: str, shift: int, state: str, day: date) -> int:
        return state_days[donors_by_shift[shift][state], day][term]

    def build_shifted_model(shift: int) -> Model:
        lookups = {
            term: Lookup(
                term, tuple(STATE_DAY_KEYS), partial(get_shifted_ban, term, shift)
            )
            for term in BAN_TERMS
        }
        return replace(
            model, terms=tuple(lookups.get(term, term) for term in model.terms)
        )

    fits = (
        fit_models(
            core_df,
            models.SITE,
            {shift: build_shifted_model(shift) for shift in range(len(states))},
        )
        if states
        else {}
    )
    test_stats = {shift: _get_test_statistics(fit) for shift, fit in fits.items()}
    abs_z_scores = [abs(z) for *_, z in test_stats.values() if z is not None]

    def build_result_row(shift: int) -> tuple:
        estimate, std_error, z = test_stats[shift]
        rank = (
            None
            if z is None
            else sum(abs_z >= TIE_THRESHOLD * abs(z) for abs_z in abs_z_scores)
        )
        treated_rows = sum(
            row.size * get_shifted_ban(_TESTED_TERM, shift, row.state_fips, row.date)
            for row in observed_days
        )
        return (
            shift,
            estimate,
            std_error,
            z,
            rank and rank / len(abs_z_scores),
            treated_rows,
            rank,
            fits[shift].converged,
        )

    return create_local_dataframe(
        sample.sparkSession, map(build_result_row, fits), PLACEBOS.schema
    )


def _get_test_statistics(fit: Fit) -> tuple[float | None, float | None, float | None]:
    term = fit.terms[_TESTED_TERM]
    estimate = zero_if_negligible(term.estimate, EVENT_ZERO_TOLERANCE)
    std_error = zero_if_negligible(term.std_error, EVENT_ZERO_TOLERANCE)
    return estimate, std_error, estimate / std_error if std_error else None
