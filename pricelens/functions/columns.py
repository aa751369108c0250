"""Small column-expression helpers shared by the operators.

All of them return native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_ntz(value: str | dt.date | dt.datetime) -> Column:
    """A literal local timestamp (no zone), e.g. ``'2023-01-01 00:00:00'``."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def midnight(date_col: Column) -> Column:
    """Local timestamp at the start of a date."""
    return date_col.cast("timestamp_ntz")


def is_zero(c: str | Column) -> Column:
    """True only for an exact 0; null and NaN give false (never null)."""
    c = col(c)
    return F.coalesce(c == F.lit(0.0), F.lit(False))


def not_zero(c: str | Column) -> Column:
    """Null and NaN count as "not zero"; never null itself."""
    return ~is_zero(c)


def real(c: str | Column) -> Column:
    """The value, with NaN turned into null (infinities kept)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def literal_rows(spark, rows: list[tuple], names: list[str]):
    """A tiny constant table built inside the JVM (no Python-to-JVM data transfer)."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(r, names)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
