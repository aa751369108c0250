"""Matching sales to repricing windows.

A repricing (product_id, current_price_date) with half-width ``periodic``
covers the sale times from midnight ``periodic`` days before the repricing
date up to and including midnight ``periodic + 1`` days after it. So whole
days ``d - periodic .. d + periodic`` are in, and on day ``d + periodic + 1``
only lines posted at exactly midnight are in.

Two physical shapes are used, both equi-joins so no task ever compares one
product's lines with all of its repricings:

* line level (:func:`reprice_interval_join`): each repricing is expanded to
  the weeks that its window touches and joined to lines on (product_id, week).
  A hot product's lines are spread over its weeks; adaptive skew handling
  splits any week that is still too large.
* day level (:func:`daily_reprice_sales`): lines are first summed per
  (product, day), keeping the midnight-only part separately, then joined to
  repricings on product with the day range. After that pre-aggregation a
  product has at most one row per calendar day, so the range join's work per
  product is bounded by the span of the data, not by its sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import midnight

REPRICE_KEY = ["product_id", "current_price_date"]
REPRICE_ATTRIBUTES = [
    "last_price_date", "periodic",
    "koef_change_sale", "koef_change_revenue", "koef_change_profit",
    "koef_var_sale", "koef_var_revenue", "koef_var_profit",
    "current_price", "last_price", "delta_price",
]
MEASURES = ["count_sale", "sum_sale", "sum_sale_clean", "cost_price_clean"]


def reprice_events(price_changes: DataFrame) -> DataFrame:
    """One row per repricing; exact repeated rows of the source count once.

    Rows equal in (product_id, current_price_date) are copies, so keeping one
    per key is exact and does not depend on comparing NaN coefficients.
    """
    return price_changes.dropDuplicates(REPRICE_KEY)


def window_start(cpd: Column, periodic: Column) -> Column:
    return F.date_sub(cpd, periodic)


def window_last_full_day(cpd: Column, periodic: Column) -> Column:
    return F.date_add(cpd, periodic)


def window_midnight_day(cpd: Column, periodic: Column) -> Column:
    return F.date_add(cpd, periodic + F.lit(1))


def week(day: Column) -> Column:
    """Number of the seven-day stretch that holds a day, counted from 1970-01-01."""
    return F.floor(F.unix_date(day) / 7).cast("int")


def join_by_week(lines: DataFrame, spans: DataFrame, first: str, last: str, day: str) -> DataFrame:
    """Each line with its product's spans that hold its ``day``; spans run from ``first`` to ``last``.

    Spans are laid out by week. That multiplies them after Spark has measured
    them, so they would be broadcast however many they become; a merge join
    keeps them on the executors.
    """
    laid_out = spans.withColumn("week", F.explode(F.sequence(week(F.col(first)), week(F.col(last)))))
    return (lines.withColumn("week", week(F.col(day))).join(laid_out.hint("merge"), ["product_id", "week"])
            .where(F.col(day).between(F.col(first), F.col(last))).drop("week"))


def reprice_interval_join(lines: DataFrame, reprices: DataFrame) -> DataFrame:
    """Pairs of a normalised sale line and each repricing window containing it.

    ``lines`` carries recorder_id, line_number, product_id, period and the
    four measures; ``reprices`` one row per repricing. A line in several
    windows appears once per window.
    """
    cpd, per = F.col("current_price_date"), F.col("periodic")
    spans = reprices.select("product_id", "current_price_date", "periodic", window_start(cpd, per).alias("first_day"),
                            window_midnight_day(cpd, per).alias("midnight_day"))
    joined = join_by_week(lines.withColumn("sale_day", F.to_date("period")), spans, "first_day", "midnight_day", "sale_day")
    keep = (F.col("sale_day") < F.col("midnight_day")) | (F.col("period") == midnight(F.col("sale_day")))
    return joined.where(keep).select(
        "recorder_id", "line_number", "product_id", "period", "current_price_date",
        "periodic", *MEASURES)


def daily_line_totals(lines: DataFrame) -> DataFrame:
    """Per (product, sale day): line count and sums, all lines and midnight-only.

    Sums skip nulls and are null when every value is null, as SQL ``SUM``.
    """
    at_midnight = F.col("period") == midnight(F.to_date("period"))
    aggs = [F.count(F.lit(1)).alias("lines"),
            F.count(F.when(at_midnight, F.lit(1))).alias("midnight_lines")]
    aggs += [F.sum(m).alias(m) for m in MEASURES]
    aggs += [F.sum(F.when(at_midnight, F.col(m))).alias(f"midnight_{m}") for m in MEASURES]
    return lines.groupBy("product_id", F.to_date("period").alias("date")).agg(*aggs)


def daily_reprice_sales(lines: DataFrame, reprices: DataFrame) -> DataFrame:
    """Daily sums of matched lines per (product, day, repricing).

    Equal to grouping the pairs of :func:`reprice_interval_join` by
    (product_id, day of period, current_price_date), with the repricing's
    attributes carried unchanged; days without matched lines have no row.
    """
    daily = daily_line_totals(lines)
    return daily_reprice_from_totals(daily, reprices)


def daily_reprice_from_totals(daily: DataFrame, reprices: DataFrame) -> DataFrame:
    """The day-level window join on per-(product, day) totals."""
    r = reprices.select("product_id", "current_price_date", *REPRICE_ATTRIBUTES)
    cpd, per = F.col("current_price_date"), F.col("periodic")
    cond = [daily["product_id"] == r["product_id"],
            daily["date"] >= window_start(r["current_price_date"], r["periodic"]),
            daily["date"] <= window_midnight_day(r["current_price_date"], r["periodic"])]
    joined = daily.join(r, cond, "inner").drop(r["product_id"])
    full_day = F.col("date") <= window_last_full_day(cpd, per)
    out = joined.where(full_day | (F.col("midnight_lines") > 0))
    measures = [F.when(full_day, F.col(m)).otherwise(F.col(f"midnight_{m}")).alias(m)
                for m in MEASURES]
    return out.select("product_id", "date", "current_price_date", *REPRICE_ATTRIBUTES, *measures)


def daily_reprice_from_pairs(pairs: DataFrame, reprices: DataFrame) -> DataFrame:
    """Reference form: group the line-level pairs, then attach attributes.

    Kept as the plain statement of the result; tests check that
    :func:`daily_reprice_sales` agrees with it.
    """
    sums = (pairs.groupBy("product_id", F.to_date("period").alias("date"), "current_price_date")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    attrs = reprices.select("product_id", "current_price_date", *REPRICE_ATTRIBUTES)
    return sums.join(attrs, REPRICE_KEY, "inner").select(
        "product_id", "date", "current_price_date", *REPRICE_ATTRIBUTES, *MEASURES)


def window_coverage(reprices: DataFrame) -> DataFrame:
    """Per (product, day): how many repricing windows cover it, and which.

    ``*_any`` counts windows whose whole days include the day (what a line at
    any time of that day sees); ``*_midnight`` also counts windows whose last
    instant is that day's midnight (what a line posted exactly at midnight
    sees). Built from the repricings alone: at most 2·periodic + 2 rows each.
    """
    cpd, per = F.col("current_price_date"), F.col("periodic")
    days = reprices.select(
        "product_id", "current_price_date", "periodic",
        F.explode(F.sequence(window_start(cpd, per), window_midnight_day(cpd, per))).alias("sale_day"))
    full = F.col("sale_day") <= window_last_full_day(cpd, per)
    return days.groupBy("product_id", "sale_day").agg(
        F.count_if(full).alias("windows_any"),
        F.min(F.when(full, cpd)).alias("first_any"), F.max(F.when(full, cpd)).alias("last_any"),
        F.count(F.lit(1)).alias("windows_midnight"),
        F.min(cpd).alias("first_midnight"), F.max(cpd).alias("last_midnight"))


def overlapping_window_lines(lines: DataFrame, reprices: DataFrame) -> DataFrame:
    """Lines counted in two or more repricing windows of their product.

    Each line is matched to the coverage of its (product, day) — one row per
    key — so the join never multiplies lines by windows; days covered by
    fewer than two windows are dropped before the join.
    """
    cover = window_coverage(reprices).where(F.col("windows_midnight") >= 2)
    keyed = lines.select("recorder_id", "line_number", "product_id", "period",
                         F.to_date("period").alias("sale_day"))
    joined = keyed.join(cover, ["product_id", "sale_day"], "inner")
    at_midnight = F.col("period") == midnight(F.col("sale_day"))

    def pick(name: str):
        return F.when(at_midnight, F.col(f"{name}_midnight")).otherwise(F.col(f"{name}_any"))

    return (joined.select("recorder_id", "line_number", "product_id",
                          pick("windows").alias("windows"), pick("first").alias("first_reprice"),
                          pick("last").alias("last_reprice"))
            .where(F.col("windows") >= 2))


def overlapping_from_pairs(pairs: DataFrame) -> DataFrame:
    """Reference form of :func:`overlapping_window_lines`: group the line pairs."""
    return (pairs.groupBy("recorder_id", "line_number")
            .agg(F.min("product_id").alias("product_id"),
                 F.count(F.lit(1)).alias("windows"),
                 F.min("current_price_date").alias("first_reprice"),
                 F.max("current_price_date").alias("last_reprice"))
            .where(F.col("windows") >= 2))


def repricings_without_sales(reprices: DataFrame, daily: DataFrame) -> DataFrame:
    """Repricings with no row in the daily fact: no qualifying sale in the window."""
    return (reprices.join(daily.select(*REPRICE_KEY), REPRICE_KEY, "left_anti")
            .select("product_id", "current_price_date", "periodic", "current_price"))
