"""Data-quality audits of the sources: dangling references and repricing chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .register import current_lines
from .windows import reprice_events

DELTA_TOLERANCE = 0.005


def reference_integrity_report(register: DataFrame, counterparty: DataFrame, products: DataFrame,
                               price_changes: DataFrame, category_dim: DataFrame,
                               seasonality: DataFrame, decisions: DataFrame,
                               pricing_types: DataFrame) -> DataFrame:
    """Rows whose references point at nothing, one row per check (all six).

    Each check is an anti-join against the referenced keys, followed by a
    count; fixed-size catalogues (categories, algorithms) are broadcast.
    """
    cur = current_lines(register).select("product_id", "counterparty_id")
    prod_ids = products.select("product_id")
    guids = F.broadcast(category_dim.select(F.col("guid").alias("category_id")))
    types = F.broadcast(pricing_types.select(F.col("type_id").alias("algorithm")))

    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check"), "rows")

    checks = [
        count("register_unknown_product", cur.join(prod_ids, "product_id", "left_anti")),
        count("register_unknown_counterparty",
              cur.where(F.col("counterparty_id").isNotNull())
              .join(counterparty.select("counterparty_id"), "counterparty_id", "left_anti")),
        count("product_unknown_category",
              products.where(F.col("category_id").isNotNull()).join(guids, "category_id", "left_anti")),
        count("reprice_unknown_product",
              reprice_events(price_changes).join(prod_ids, "product_id", "left_anti")),
        count("decision_unknown_algorithm",
              decisions.where(F.col("algorithm").isNotNull()).join(types, "algorithm", "left_anti")),
        count("seasonality_unknown_category", seasonality.join(guids, "category_id", "left_anti")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.col("rows").cast("bigint"))


def reprice_chain_check(price_changes: DataFrame) -> DataFrame:
    """Repricings whose previous date, previous price or delta disagree with the chain.

    The chain is ordered by repricing date within a product; a product has a
    few repricings, so each window partition is small.
    """
    r = reprice_events(price_changes)
    w = Window.partitionBy("product_id").orderBy("current_price_date")
    r = (r.withColumn("exp_date", F.lag("current_price_date").over(w))
         .withColumn("exp_price", F.lag("current_price").over(w)))
    exp_delta = F.col("current_price") - F.col("exp_price")
    date_bad = ~F.col("last_price_date").eqNullSafe(F.col("exp_date"))
    price_bad = ~F.col("last_price").eqNullSafe(F.col("exp_price"))
    one_null = F.col("delta_price").isNull() != exp_delta.isNull()
    delta_bad = one_null | F.coalesce(F.abs(F.col("delta_price") - exp_delta) > F.lit(DELTA_TOLERANCE),
                                      F.lit(False))
    problems = F.array_compact(F.array(
        F.when(date_bad, F.lit("last_price_date")),
        F.when(price_bad, F.lit("last_price")),
        F.when(delta_bad, F.lit("delta_price"))))
    return (r.select("product_id", "current_price_date", F.explode(problems).alias("problem")))


def _percent_change(after, before):
    ok = after.isNotNull() & before.isNotNull() & (before != 0)
    return F.when(ok, F.round(F.lit(100.0) * (after - before) / F.abs(before), 2)).otherwise(F.lit(0.0))


def reprice_coefficients_recompute(daily: DataFrame) -> DataFrame:
    """Change and variation coefficients recomputed from the daily sales of each window.

    Uses the seasonality-free daily sums of matched lines (quantity, net
    revenue, profit = net revenue - cost) per (product, repricing). Before =
    days before the repricing date, after = from it on. Change = percent
    change of the daily mean after vs before, rounded to 2 places (0 when a
    side has no days or the mean before is 0); variation = sample deviation /
    |mean| over the whole window. The stored values are carried beside the
    recomputed ones with their differences, to audit the precomputed table.
    """
    before = F.col("date") < F.col("current_price_date")
    values = {"sale": F.col("count_sale"), "revenue": F.col("sum_sale_clean"),
              "profit": F.col("sum_sale_clean") - F.col("cost_price_clean")}
    aggs = []
    for k, x in values.items():
        aggs += [F.avg(F.when(before, x)).alias(f"{k}_b"), F.avg(F.when(~before, x)).alias(f"{k}_a"),
                 F.stddev_samp(x).alias(f"{k}_sd"), F.avg(x).alias(f"{k}_mu"),
                 F.max(f"koef_change_{k}").alias(f"stored_change_{k}"),
                 F.max(f"koef_var_{k}").alias(f"stored_var_{k}")]
    per = daily.groupBy("product_id", "current_price_date").agg(
        F.count(F.lit(1)).alias("sale_days"), *aggs)
    cols = ["product_id", "current_price_date", "sale_days"]
    for k in values:
        change = _percent_change(F.col(f"{k}_a"), F.col(f"{k}_b"))
        var = F.when(F.col(f"{k}_mu") != 0, F.round(F.col(f"{k}_sd") / F.abs(F.col(f"{k}_mu")), 4))
        cols += [change.alias(f"koef_change_{k}"), F.col(f"stored_change_{k}").alias(f"stored_koef_change_{k}"),
                 (change - F.col(f"stored_change_{k}")).alias(f"diff_koef_change_{k}"),
                 var.alias(f"koef_var_{k}"), F.col(f"stored_var_{k}").alias(f"stored_koef_var_{k}")]
    return per.select(*cols)
