"""Reference implementations of selected queries in DuckDB SQL. They compare full texts and serve as test oracles."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent

CONTAMINATION_REPORT = (_SQL_DIR / "contamination_report.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
QUALITY_REPORT = (_SQL_DIR / "quality_report.sql").read_text(encoding="utf-8")
BENCHMARK_SEARCH = (_SQL_DIR / "benchmark_search.sql").read_text(encoding="utf-8")
