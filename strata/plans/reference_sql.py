"""Reference SQL for the queries whose result SQL can state exactly.

Each ``.sql`` file in ``sql/`` is written for DuckDB over the raw tables registered as
views under their own names (``clientes``, ``cartao``, ``transacoes``). The tests run
both engines on the same Parquet files and compare the rows as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# A file whose first lines hold ``-- with: NAME`` continues the common table
# expressions of ``sql/NAME.sql``, which is put in front of it.
WITH_HEADER = "-- with: "


def reference_sql(name: str) -> str:
    """The text of ``sql/{name}.sql``, with the shared expressions it builds on."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for line in text.splitlines():
        if line.startswith(WITH_HEADER):
            return reference_sql(line[len(WITH_HEADER):].strip()) + "\n" + text
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
