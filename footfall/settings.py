"""Study configuration."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

from footfall.plans.extracts import YEARS
from footfall.plans.policy import HOLIDAYS
from footfall.plans.samples import DEFAULT_WINDOW, StudyWindow
from footfall.plans.sites import EXCLUDED_FACILITIES, INDUSTRIES
from footfall.sources.feeds import SIDE_FILE_DATES


@dataclass(frozen=True)
class Settings:
    """Study parameters. The defaults cover health-care sites under the state orders of spring 2020.

    ``holidays`` holds (epidemiological year, week, weekday) tuples. Visit feed files are included if their name
    contains one of ``years``, and side feed files if their date is within ``side_file_dates``.
    ``cluster_by`` is the site sample column used to cluster the standard errors of site-level models.
    """

    window: StudyWindow = DEFAULT_WINDOW
    holidays: tuple[tuple[int, int, int], ...] = HOLIDAYS
    industries: tuple[int, ...] = INDUSTRIES
    excluded_facilities: tuple[str, ...] = EXCLUDED_FACILITIES
    years: tuple[int, ...] = YEARS
    side_file_dates: tuple[date, date] = SIDE_FILE_DATES
    cluster_by: str = "state_fips"

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Deserialize the output of :meth:`to_json`. Missing keys use their defaults; unknown keys raise an error."""
        overrides = _lists_to_tuples(json.loads(text))
        if "window" in overrides:
            overrides["window"] = StudyWindow(**overrides["window"])
        if "side_file_dates" in overrides:
            overrides["side_file_dates"] = tuple(
                map(date.fromisoformat, overrides["side_file_dates"])
            )
        return cls(**overrides)


DEFAULT_SETTINGS = Settings()


def _lists_to_tuples(value):
    if isinstance(value, dict):
        return {name: _lists_to_tuples(item) for name, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
