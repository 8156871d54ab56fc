"""Overrides for constants in the SQL definitions, used to compute the headline effects under alternative settings."""

import re

import pyarrow as pa

VARIATION_OVERRIDES = {
    "default": {},
    "calendar": {
        "eweek BETWEEN 6 AND 23": "eweek BETWEEN 9 AND 20",
        "eweek <= 22": "eweek <= 19",
        r"\[eyear, eweek, dow\]": "[eyear, eweek, dow - 1]",
    },
    "roster": {"622310": "621498", r"AND coalesce\(facility_name.*": ""},
    "later_files": {
        "2021-01-04": "2021-01-25",
        r"(regexp_matches\()source_file": r"\1replace(source_file, '_2021', '_2020')",
    },
}
