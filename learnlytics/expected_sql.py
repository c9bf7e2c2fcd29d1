"""DuckDB SQL stating the expected result of each query, one ``<query>.sql`` file each.

Each file states, over the raw tables registered as views under their own
names, what its query returns for all load days; the tests compare the
Spark query with it.  The files sit beside the code they check, in
``plans/sql`` and ``streaming/sql``.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "streaming" / "sql")


def all_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out


def query(name: str) -> str:
    return all_queries()[name]
