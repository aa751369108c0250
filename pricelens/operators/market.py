"""Repricings against the market and the shelf: effects beyond the department's trend, and prices buyers really paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_lit
from .register import SALES_START
from .windows import REPRICE_KEY, join_by_week

#: Sums over a department add and take away quantities, which must leave exactly 0 where nothing was sold.
EXACT = "decimal(38,9)"


def _with_quiet_days(daily: DataFrame, reprices: DataFrame) -> DataFrame:
    """Sale days without a repricing, with the product's last repricing before, its next one, and its sale day before.

    A product has at most one row per day and repricing, so its series is short whatever it sells.
    """
    changes = reprices.select("product_id", F.col("current_price_date").alias("date"), F.col("current_price_date").alias("changed"))
    series = Window.partitionBy("product_id").orderBy("date")
    # Both rows of a day with a repricing see it, so that day drops out.
    before, after = series.rangeBetween(Window.unboundedPreceding, 0), series.rangeBetween(0, Window.unboundedFollowing)
    placed = daily.unionByName(changes, allowMissingColumns=True).select(
        "*", F.max("changed").over(before).alias("last_change"), F.min("changed").over(after).alias("next_change"))
    return (placed.where("quantity IS NOT NULL").withColumn("last_sale", F.lag("date").over(series))
            .where("NOT (last_change <=> date)"))


def _peer_sales(quiet: DataFrame, windows: DataFrame) -> DataFrame:
    """For each window of a department, the sales of its products that kept their price, before and after the middle.

    A sale day counts in all windows that contain it and no repricing of its
    product, and these start on consecutive days. So it adds its quantity at the
    first of them and takes it away after the last; running sums over the start
    days give every window. Work grows with sale days, not with pairs of products.
    """
    day, n = F.col("date"), F.col("periodic")
    opens = F.date_add("last_change", 1)
    closes = F.date_sub("next_change", 2 * n + 1)

    def spans(first: Column, last: Column, name: str, amount: Column) -> Column:
        # greatest and least skip nulls: a product may have no repricing on either side.
        first, last = F.greatest(first, opens), F.least(last, closes)
        return F.when(first <= last, F.array(F.struct(first.alias("start"), F.lit(name).alias("part"), amount.alias("amount")),
                                             F.struct(F.date_add(last, 1).alias("start"), F.lit(name).alias("part"), (-amount).alias("amount"))))

    one = F.lit(1).cast(EXACT)
    events = F.flatten(F.array_compact(F.array(
        spans(F.date_sub(day, n - 1), day, "before", F.col("quantity")),
        spans(F.date_sub(day, 2 * n), F.date_sub(day, n), "after", F.col("quantity")),
        # A product counts once in a window, by its first sale day there.
        spans(F.greatest(F.date_sub(day, 2 * n), F.date_add("last_sale", 1)), day, "peers", one))))
    lengths = windows.select("department_name", "periodic").distinct()
    changes = quiet.join(lengths, "department_name").select("department_name", "periodic", F.inline(events))
    asked = windows.select("department_name", "periodic", "start", F.lit(None).cast("string").alias("part"), F.lit(0).cast(EXACT).alias("amount"))
    parts = ("before", "after", "peers")
    steps = changes.unionByName(asked).groupBy("department_name", "periodic", "start").agg(
        *[F.sum(F.when(F.col("part") == p, F.col("amount")).otherwise(0)).cast(EXACT).alias(p) for p in parts])
    running = Window.partitionBy("department_name", "periodic").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select("department_name", "periodic", "start", *[F.sum(p).over(running).cast("double").alias(f"peer_{p}") for p in parts])


def market_adjusted_effect(lines: DataFrame, reprices: DataFrame, products: DataFrame, hierarchy: DataFrame,
                           as_of: str | dt.date) -> DataFrame:
    """Change of each repricing's daily sales beside that of its department's products whose price stayed.

    Repricings count if their product has a department and all their days lie in
    the period that sales are taken from. Ratios with a divisor of 0 are null.
    """
    departments = products.join(F.broadcast(hierarchy.select("category_id", "department_name")), "category_id").where(
        "department_name IS NOT NULL").select("product_id", "department_name")
    daily = lines.groupBy("product_id", F.to_date("period").alias("date")).agg(F.sum(F.col("count_sale").cast(EXACT)).cast(EXACT).alias("quantity"))
    day, n = F.col("current_price_date"), F.col("periodic")
    judged = reprices.select(*REPRICE_KEY, "periodic").join(departments, "product_id").withColumn("start", F.date_sub(day, n)).where(
        (F.col("start") >= date_lit(SALES_START)) & (F.date_add(day, n) < date_lit(as_of)))
    quiet = _with_quiet_days(daily, reprices).join(departments, "product_id")
    peers = _peer_sales(quiet, judged.select("department_name", "periodic", "start").distinct())

    sold = judged.select(*REPRICE_KEY, "periodic", "start").join(daily, "product_id").where(
        F.col("date").between(F.col("start"), F.date_add(day, n))).groupBy(*REPRICE_KEY).agg(
        *[F.sum(F.when(side, F.col("quantity"))).cast("double").alias(name)
          for name, side in (("own_before", F.col("date") < day), ("own_after", F.col("date") >= day))])

    def change(who: str) -> Column:
        before, after = (F.coalesce(f"{who}_{side}", F.lit(0.0)) for side in ("before", "after"))
        return F.try_divide(after / (n + 1), F.try_divide(before, n))

    both = judged.join(peers, ["department_name", "periodic", "start"], "left").join(sold, REPRICE_KEY, "left").select(
        *REPRICE_KEY, "department_name", F.col("peer_peers").cast("long").alias("peers"),
        change("own").alias("own_change"), change("peer").alias("peer_change"))
    return both.withColumn("adjusted_change_pct", 100 * (F.try_divide("own_change", "peer_change") - 1))


def shelf_price_check(lines: DataFrame, reprices: DataFrame, as_of: str | dt.date) -> DataFrame:
    """What buyers paid per unit while each price was in force, before discounts, beside that price.

    ``lines`` are qualifying register lines. A price is in force until the day
    before the product's next repricing. ``old_price_lines`` counts lines nearer
    to the previous price. Lines find their price by product and week, so one
    product's lines spread over many tasks.
    """
    following = F.lead("current_price_date").over(Window.partitionBy("product_id").orderBy("current_price_date"))
    last_day = F.coalesce(F.date_sub(following, 1), date_lit(as_of))
    prices = reprices.select(*REPRICE_KEY, "current_price", "last_price", F.least(last_day, date_lit(as_of)).alias("last_day"))
    in_force = prices.where("current_price_date <= last_day")
    amount = F.col("sale") + F.coalesce("discount", F.lit(0.0))
    sold = lines.select("product_id", F.to_date("period").alias("day"), "quantity", amount.alias("amount"))
    paid = join_by_week(sold, in_force, "current_price_date", "last_day", "day")
    unit = F.col("amount") / F.col("quantity")
    nearer = F.abs(unit - F.col("last_price")) < F.abs(unit - F.col("current_price"))
    found = paid.groupBy(*REPRICE_KEY).agg(F.count("*").alias("lines"), F.count_if(nearer).alias("old_price_lines"),
                                           F.try_divide(F.sum("amount"), F.sum("quantity")).alias("mean_price"))
    return prices.join(found, REPRICE_KEY, "left").select(
        *REPRICE_KEY, "current_price", "last_price", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "mean_price",
        (100 * (F.try_divide("mean_price", "current_price") - 1)).alias("deviation_pct"),
        F.coalesce("old_price_lines", F.lit(0)).cast("long").alias("old_price_lines"))
