"""SQL statements of warehouse outputs, used to check the DataFrame jobs.

Each ``NAME.sql`` states one output directly over the raw tables (registered
as views under their table names). A file whose first line is
``-- after: warehouse`` continues the WITH list of ``warehouse.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
PRELUDE = "-- after: warehouse"


def statement(name: str) -> str:
    body = (HERE / f"{name}.sql").read_text()
    if body.startswith(PRELUDE):
        base = (HERE / "warehouse.sql").read_text()
        return base + "\n" + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "warehouse")
