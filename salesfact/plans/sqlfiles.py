"""Reference SQL for DuckDB, kept beside the queries it restates.

Each ``.sql`` file in this folder states, over views named after the tables,
what one query returns.  Tests run it on DuckDB and compare with the Spark
result; it is never used to compute anything in production.  Files whose
name starts with ``_`` are shared parts, spliced in where another file
writes ``{{name}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
