"""Smoothed daily series and the coefficients recomputed on them (the new metric).

Each (product, repricing) series holds at most 2·periodic + 2 days, so the
windows below are bounded per key. Both windows share one partitioning, so
they run after a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["product_id", "current_price_date"]
CLEAN = {"sale": "clean_count_sale", "revenue": "fact_revenue_clean", "profit": "fact_profit_clean"}
ROLLING_ROWS = 3


def with_rolling_means(fact: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Adds ``<value>_mean``: mean over the row and the ``rows - 1`` before it.

    Null until a full window is available; missing days are skipped.
    """
    w = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(-(rows - 1), 0)
    full = F.count(F.lit(1)).over(w) == rows
    out = fact
    for c in CLEAN.values():
        out = out.withColumn(f"{c}_mean", F.when(full, F.avg(c).over(w)))
    return out


def rolling_means(fact: DataFrame) -> DataFrame:
    return with_rolling_means(fact).select(
        "product_id", "date", "current_price_date",
        *[f"{c}_mean" for c in CLEAN.values()])


def _change(after: Column, before: Column) -> Column:
    """Percent change of the mean after vs before; null when a side has no data or before is 0."""
    ok = after.isNotNull() & before.isNotNull() & (before != 0)
    return F.when(ok, F.round(F.lit(100.0) * (after - before) / F.abs(before), 2))


def _variation(std: Column, mean: Column) -> Column:
    return F.when(std.isNotNull() & mean.isNotNull() & (mean != 0), F.round(std / F.abs(mean), 4))


def with_smoothed_coefficients(smoothed: DataFrame) -> DataFrame:
    """Adds the change and variation coefficients of each series' moving means.

    Before = days before the repricing date, after = from it on; averages
    run over days with a moving mean. Variation = sample deviation / |mean|
    over the whole window.
    """
    w = Window.partitionBy(*SERIES)
    before = F.col("date") < F.col("current_price_date")
    out = smoothed
    for short, c in CLEAN.items():
        x = F.col(f"{c}_mean")
        out = (out.withColumn(f"koef_change_{short}",
                              _change(F.avg(F.when(~before, x)).over(w), F.avg(F.when(before, x)).over(w)))
               .withColumn(f"koef_var_{short}", _variation(F.stddev_samp(x).over(w), F.avg(x).over(w))))
    return out


K_METRICS_COLUMNS = [
    "product_code", "product_id", "date", "current_price_date", "current_price", "last_price",
    "koef_change_sale", "koef_change_revenue", "koef_change_profit",
    "koef_var_sale", "koef_var_revenue", "koef_var_profit",
    "clean_count_sale", "clean_count_sale_mean", "fact_revenue_clean", "fact_revenue_clean_mean",
    "fact_profit_clean", "fact_profit_clean_mean",
]


def k_metrics_new(fact: DataFrame) -> DataFrame:
    """The smoothed-metric table: moving means and recomputed coefficients per row."""
    base = fact.select("product_code", "product_id", "date", "current_price_date", "current_price",
                       "last_price", *CLEAN.values())
    return with_smoothed_coefficients(with_rolling_means(base)).select(*K_METRICS_COLUMNS)


def rolling_coefficients(k_metrics: DataFrame) -> DataFrame:
    """One row per repricing series with its recomputed coefficients."""
    cols = ["koef_change_sale", "koef_change_revenue", "koef_change_profit",
            "koef_var_sale", "koef_var_revenue", "koef_var_profit"]
    return (k_metrics.groupBy("product_code", "product_id", "current_price_date")
            .agg(*[F.max(c).alias(c) for c in cols], F.count(F.lit(1)).alias("days")))
