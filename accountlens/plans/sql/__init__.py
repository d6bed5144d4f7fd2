"""SQL statements of what some jobs return, written for DuckDB over the same tables.

They state the expected result of a job independently of its Spark plan and serve as
its test: the tables are registered as views under their own names. A line
``-- @include NAME`` is replaced by the shared fragment ``_NAME.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @include "):
            out.append(_expand((_HERE / f"_{stripped.split()[-1]}.sql").read_text(encoding="utf-8")))
        else:
            out.append(line)
    return "\n".join(out)


def load(name: str) -> str:
    return _expand((_HERE / f"{name}.sql").read_text(encoding="utf-8"))


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
