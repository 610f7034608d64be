"""Independent SQL statements of what some reports compute.

Each ``sql/<name>.sql`` file states a report in plain SQL over tables named
like the stored tables.  They serve as cross-checks: the same question asked
of a second engine must give the same rows as the DataFrame plan.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# ``{{name}}`` inside a statement stands for the statement ``name`` as a subquery.
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)).strip() + ")", text)


def available() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
