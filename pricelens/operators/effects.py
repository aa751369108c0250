"""What repricings did: the scorecard, effects per category, elasticity, changed verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import date_lit
from .register import SALES_START
from .selection import LEVELS
from .smoothing import SERIES
from .ttest import METRICS, conclusions_long

#: Below this, a spread of price changes is no spread and a result is 0.
NEGLIGIBLE = 1e-6


def reprice_scorecard(fact: DataFrame, new_coefficients: DataFrame, results: DataFrame, hierarchy: DataFrame,
                      status: DataFrame, algorithms: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One wide row per repricing of the fact; what has no match is null.

    Attributes are the same in all fact rows of a repricing, so any row's do.
    ``window_complete`` tells whether the analysis window lies within the
    period that sales were taken from.
    """
    values = ["product_code", "category_id", "periodic", "current_price", "last_price", "delta_price",
              *[f"koef_change_{v}" for v in ("sale", "revenue", "profit")]]
    day = F.col("current_price_date")
    before = F.count_if(F.col("date") < day).alias("days_before")
    after = F.count_if(F.col("date") >= day).alias("days_after")
    per = fact.groupBy(*SERIES).agg(*[F.first(v).alias(v) for v in values], before, after)

    new = new_coefficients.select(*SERIES, *[F.col(f"koef_change_{v}").alias(f"koef_new_{v}")
                                             for v in ("sale", "revenue", "profit")])
    verdicts = results.select("product_code", "current_price_date",
                              *[F.col(f"tt_string_conclusion_{m}").alias(f"verdict_{m}") for m in METRICS])
    categories = F.broadcast(hierarchy.select("category_id", "department_name", "category_name"))
    # A repricing has at most as many names as there are algorithms.
    named = algorithms.groupBy(*SERIES).agg(F.array_sort(F.collect_set("algorithm_name")).alias("names"))
    complete = ((F.date_sub(day, F.col("periodic")) >= date_lit(SALES_START))
                & (F.date_add(day, F.col("periodic")) < date_lit(as_of)))
    return (per.join(new, SERIES, "left").join(named, SERIES, "left")
            .join(status.select("product_id", "class_product"), "product_id", "left")
            .join(verdicts, ["product_code", "current_price_date"], "left").join(categories, "category_id", "left")
            .select("product_id", "current_price_date", "product_code", "department_name", "category_name",
                    "class_product", F.when(F.size("names") > 0, F.array_join("names", ", ")).alias("algorithms"),
                    *values[3:], *new.columns[2:], *verdicts.columns[2:], "days_before", "days_after",
                    complete.alias("window_complete")))


def verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Verdicts that differ between two test results, or that only one of them has."""
    keys = ["product_code", "current_price_date", "metric"]
    old = conclusions_long(before).withColumnRenamed("conclusion", "conclusion_before")
    new = conclusions_long(after).withColumnRenamed("conclusion", "conclusion_after")
    return old.join(new, keys, "full").where(
        ~F.col("conclusion_before").eqNullSafe(F.col("conclusion_after"))).select(*keys, "conclusion_before", "conclusion_after")


def category_effect_summary(tests: DataFrame, fact: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Counts of effects by price direction and metric at every level of the category tree.

    Level 0 holds all tested repricings; a repricing counts at a deeper level if
    its category has a name there. A code that several products share takes the
    category of the smallest product id. Counts are formed per category first,
    so only a few rows per category are spread over the levels.
    """
    category = (fact.where(F.col("product_code").isNotNull()).groupBy("product_code")
                .agg(F.min(F.struct("product_id", "category_id")).getField("category_id").alias("category_id")))
    effects = ("positive", "negative", "unknown")
    counts = [F.count(F.lit(1)).alias("repricings"), *[F.count_if(F.col("effect") == e).alias(e) for e in effects]]
    per = (tests.join(category, "product_code", "left").groupBy("category_id", "metric", "direction").agg(*counts)
           .join(F.broadcast(hierarchy.select("category_id", *LEVELS)), "category_id", "left"))

    def at(level: int) -> Column:
        names = [(F.col(n) if i < level else F.lit(None).cast("string")).alias(n) for i, n in enumerate(LEVELS)]
        row = F.struct(F.lit(level).alias("level"), *names)
        return F.when(F.col(LEVELS[level - 1]).isNotNull(), row) if level else row

    spread = per.select(F.explode(F.array(*[at(level) for level in range(len(LEVELS) + 1)])).alias("place"),
                        "metric", "direction", "repricings", *effects).where("place IS NOT NULL")
    return (spread.select("place.*", "metric", "direction", "repricings", *effects)
            .groupBy("level", *LEVELS, "metric", "direction")
            .agg(*[F.sum(c).alias(c) for c in ("repricings", *effects)]))


def price_elasticity(fact: DataFrame) -> DataFrame:
    """Per category: slope of log quantity change on log price change over its repricings, with its error.

    A repricing counts when its prices differ and both prices and both mean
    daily quantities, before and from the new price on, are positive and finite.
    """
    before = F.col("date") < F.col("current_price_date")
    quantity = F.col("clean_count_sale")
    per = fact.where(F.col("category_id").isNotNull()).groupBy("category_id", *SERIES).agg(
        F.first("current_price").alias("price"), F.first("last_price").alias("last_price"),
        F.avg(F.when(before, quantity)).alias("mean_before"), F.avg(F.when(~before, quantity)).alias("mean_after"))
    for c in ("price", "last_price", "mean_before", "mean_after"):
        per = per.where((F.col(c) > 0) & (F.col(c) < float("inf")))
    changes = per.where("price != last_price").select(
        "category_id", F.log(F.col("price") / F.col("last_price")).alias("x"),
        F.log(F.col("mean_after") / F.col("mean_before")).alias("y"))
    fit = changes.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("repricings"), (F.max("x") - F.min("x")).alias("spread"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"))
    n = F.col("repricings")
    spread = F.col("spread") > NEGLIGIBLE
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    rest = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    error = F.sqrt(F.try_divide(F.try_divide(rest, n - 2), F.col("sxx")))

    def shown(x: Column) -> Column:
        return F.when(F.abs(x) < NEGLIGIBLE, F.lit(0.0)).otherwise(x)

    return fit.select("category_id", "repricings", F.when(spread & (n >= 2), shown(slope)).alias("elasticity"),
                      F.when(spread & (n >= 3), shown(error)).alias("std_error"))
