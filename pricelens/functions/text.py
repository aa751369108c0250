"""Text labels for reports and charts, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Russian month names in the genitive case, January to December, as used in
# dates like "5 марта 2023 г.".
MONTHS_GENITIVE = ["января", "февраля", "марта", "апреля", "мая", "июня",
                   "июля", "августа", "сентября", "октября", "ноября", "декабря"]


def long_date_ru(date_col: Column) -> Column:
    """'5 марта 2023 г.' for 2023-03-05; null stays null."""
    months = F.array(*[F.lit(m) for m in MONTHS_GENITIVE])
    return F.when(date_col.isNotNull(), F.concat_ws(
        " ", F.dayofmonth(date_col).cast("string"), F.element_at(months, F.month(date_col)),
        F.year(date_col).cast("string"), F.lit("г.")))


def short_title(name: Column, keep: int = 39, cut: int = 40) -> Column:
    """The name when at most ``keep`` characters, else its first ``cut`` plus '...'."""
    return F.when(F.length(name) <= keep, name).otherwise(F.concat(F.substring(name, 1, cut), F.lit("...")))


def with_write_date(df: DataFrame, write_date: DataFrame) -> DataFrame:
    """Attach the snapshot's one-row refresh stamp to every row (broadcast, no shuffle)."""
    return df.crossJoin(F.broadcast(write_date.select("write_date").limit(1)))
