"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a complete query over the input tables registered
as views under their own names. Files starting with ``_`` are shared common
table expressions. A file includes another one with ``-- include: <file>``.
"""

from __future__ import annotations

import pathlib

_HERE = pathlib.Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of ``name`` with its included CTE blocks expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            lines.append(reference_sql(line.removeprefix("-- include: ").strip().removesuffix(".sql")))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
