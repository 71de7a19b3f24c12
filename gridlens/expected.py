"""DuckDB SQL stating what each job returns, kept beside the jobs as their test.

Each ``.sql`` file under ``gridlens/sql`` defines one relation with a single
SELECT.  Its first line may name the relations it reads, as
``-- uses: a, b``; the tables of the source folder are available under their
own names.  ``expected_sql(name)`` assembles one statement: the relations it
needs, in dependency order, as a WITH chain, then ``SELECT * FROM name``.
"""

from __future__ import annotations

import os
from functools import lru_cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


@lru_cache(maxsize=None)
def _definition(name: str) -> tuple[tuple[str, ...], str]:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:"):].split(",") if u.strip())
    return uses, text.strip().rstrip(";")


def _order(name: str, seen: dict[str, None], stack: tuple[str, ...] = ()) -> None:
    if name in seen:
        return
    if name in stack:
        raise ValueError(f"cycle through {name}")
    for dep in _definition(name)[0]:
        _order(dep, seen, stack + (name,))
    seen[name] = None


def expected_sql(name: str) -> str:
    """One DuckDB statement returning what the job ``name`` returns."""
    seen: dict[str, None] = {}
    _order(name, seen)
    ctes = ",\n".join(f"{n} AS (\n{_definition(n)[1]}\n)" for n in seen)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def available() -> list[str]:
    if not os.path.isdir(SQL_DIR):
        return []
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def expected_sql_all(jobs: list[str] | None = None) -> dict[str, str]:
    """SQL of every job that has a definition (helper relations are skipped when
    ``jobs`` names the jobs to keep)."""
    names = available() if jobs is None else [j for j in jobs if j in available()]
    return {n: expected_sql(n) for n in names}
