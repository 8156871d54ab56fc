"""Reference implementations of the queries in DuckDB SQL, used to test the Spark plans.

They are written for clarity rather than speed. Each ``<name>.sql`` selects from the input tables and
from the dependencies declared after ``-- uses:`` on its first line.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"


class SqlDefinitions:
    """SQL definitions loaded from this package and any additional ``folders``."""

    def __init__(self, *folders: Path):
        files = (
            file
            for folder in (Path(__file__).parent, *folders)
            for file in sorted(folder.glob("*.sql"))
        )
        self.texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def needs(self, name: str) -> list[str]:
        """Return a definition's direct and transitive dependencies in topological order."""
        first_line = self.texts.get(name, "").partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_PREFIX).replace(",", " ").split()
            if first_line.startswith(_USES_PREFIX)
            else []
        )
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*self.needs(direct_dep), direct_dep)
            )
        )

    def is_self_contained(self, name: str) -> bool:
        """Return whether a query and all its dependencies are defined in SQL.

        Queries that depend on parsed HTML table cells need those supplied externally.
        """
        return all(dep in self.texts for dep in (*self.needs(name), name))

    def statement(self, name: str) -> str:
        """Build a single statement that computes the definition from the input tables, with dependencies as CTEs."""
        ctes = [
            f"{cte_name} AS MATERIALIZED (\n{self.texts[cte_name]})"
            for cte_name in (*self.needs(name), name)
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
