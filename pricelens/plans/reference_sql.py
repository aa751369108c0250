"""Plain-SQL statements of what the reports return, used to test them.

Each ``sql/<report>.sql`` file states one report's result in the DuckDB
dialect over views named after the source tables. It continues the WITH list
of ``sql/common.sql``, which defines the current register lines, qualifying
sales, the daily fact and the dimensions once. The Spark jobs do not run
this SQL; tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

from ..functions.stats import small_df_grid

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "common")


def reference_sql(name: str) -> str:
    """The full statement of one report: shared definitions plus its own body.

    The shared part names the exact Student-t critical values for small
    degrees of freedom as a placeholder, filled with the same table of
    quantiles the Spark test uses (it is a mathematical table, not data).
    """
    common = (SQL_DIR / "common.sql").read_text(encoding="utf-8").rstrip()
    grid = ", ".join(repr(v) for v in small_df_grid())
    common = common.replace("{{T_CRITICAL_GRID}}", grid)
    body = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return f"{common}\n{body}\n"
