"""Reference SQL that specifies the expected result of each query.

Each statement is stored next to its query's code as ``sql/<query>.sql``, uses the DuckDB dialect
and reads views named after the input tables. They favor clarity over scalability: the tests run
them on small ledgers and compare the results with the jobs' output.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def prepend_shared_ctes(query: str) -> str:
    """Return ``query`` prefixed with the shared CTEs that it may reference."""
    shared_ctes = (_PACKAGE_DIR / "plans" / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query})"


def statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load all reference SQL statements under ``root``, keyed by query name."""
    paths = sorted(root.glob("**/sql/*.sql"))
    return {
        path.stem: prepend_shared_ctes(path.read_text(encoding="utf-8"))
        for path in paths
    }
