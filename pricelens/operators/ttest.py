"""Before/after tests of each repricing and the verdicts built on them.

For each repricing (product code, date) the cleaned daily values before the
new price (date < repricing date) are compared with those from the
repricing date on, by a two-sided Welch t-test at 5 %. Per-repricing
moments are one grouped aggregation of the fact; the test itself is
arithmetic on those few numbers. Only the normality test needs the values
themselves, one for each day of a repricing's window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.normality import varies, with_anderson_darling
from ..functions.stats import t_p_value, with_t_critical, with_welch

# Metric name → cleaned fact column.
METRICS = {"sales": "clean_count_sale", "revenue": "fact_revenue_clean", "profit": "fact_profit_clean"}

# Verdict symbols: price up / down, then effect positive / negative / unknown.
PRICE_UP, PRICE_DOWN = "👍", "👎"
EFFECT_POSITIVE, EFFECT_NEGATIVE, EFFECT_UNKNOWN = "✅", "❌", "❔"
NORMAL_TEXT, NOT_NORMAL_TEXT = "Нормальное", "Не нормальное"
NORMALITY_ALPHA = 0.05
# Share of false alarms accepted among all verdicts that hold.
FALSE_DISCOVERY_RATE = 0.05
# Slices of p-values per factor e, so that no task ranks a large share of all tests.
P_SLICES = 256


def _moments(fact: DataFrame, series: bool = False, shape: bool = False) -> DataFrame:
    """Per (code, repricing) and metric: counts, means, variances, with ``series`` what the normality test needs, and with ``shape`` skewness and kurtosis."""
    coded = fact.where(F.col("product_code").isNotNull())
    before = F.col("date") < F.col("current_price_date")
    aggs: list[Column] = [F.min_by("delta_price", F.col("product_id")).alias("delta_price")]
    for m, c in METRICS.items():
        x = F.col(c)
        xb = F.when(before, x)
        xa = F.when(~before, x)
        aggs += [F.count(xb).alias(f"{m}__nb"), F.avg(xb).alias(f"{m}__mb"), F.var_samp(xb).alias(f"{m}__vb"),
                 F.count(xa).alias(f"{m}__na"), F.avg(xa).alias(f"{m}__ma"), F.var_samp(xa).alias(f"{m}__va")]
        if series:
            aggs += [F.count(x).alias(f"{m}__n"), F.avg(x).alias(f"{m}__mean"), F.stddev_samp(x).alias(f"{m}__deviation"),
                     F.collect_list(x).alias(f"{m}__xs")]
        if shape:
            aggs += [F.skewness(x).alias(f"{m}__skew"), F.kurtosis(x).alias(f"{m}__kurt")]
    # Days are smaller than what is gathered from them, so they are shuffled before and not after grouping.
    days = coded.select("product_code", "current_price_date", "date", "product_id", "delta_price", *METRICS.values())
    return days.repartition("product_code", "current_price_date").groupBy("product_code", "current_price_date").agg(*aggs)


def _long(moments: DataFrame, series: bool = False, shape: bool = False) -> DataFrame:
    values = ("nb", "mb", "vb", "na", "ma", "va") + (("n", "mean", "deviation", "xs") if series else ()) + (("skew", "kurt") if shape else ())
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"),
                 *[F.col(f"{m}__{s}").alias(s) for s in values])
        for m in METRICS])).alias("r")
    return moments.select("product_code", "current_price_date", "delta_price", rows) \
        .select("product_code", "current_price_date", "delta_price", "r.*")


def _tested(fact: DataFrame, series: bool = False) -> DataFrame:
    """Long per-metric moments with t statistic, df, critical value and verdict parts."""
    lg = with_welch(_long(_moments(fact, series), series), "nb", "mb", "vb", "na", "ma", "va")
    lg = with_t_critical(lg, "welch_df", "t_crit")
    significant = F.coalesce(F.abs(F.col("t_stat")) > F.col("t_crit"), F.lit(False))
    direction = (F.when(F.col("delta_price") > 0, F.lit("up"))
                 .when(F.col("delta_price") < 0, F.lit("down")))
    lg = lg.withColumn("significant", significant).withColumn("direction", direction)
    effect = (F.when(F.col("significant") & (F.col("t_stat") > 0), F.lit("positive"))
              .when(F.col("significant") & (F.col("t_stat") < 0), F.lit("negative"))
              .otherwise(F.lit("unknown")))
    return lg.withColumn("effect", effect)


def reprice_ttest(fact: DataFrame) -> DataFrame:
    """Per repricing and metric: sizes, means, Welch t, df, significance, verdict parts."""
    return _tested(fact).select(
        "product_code", "current_price_date", "metric",
        F.col("nb").cast("bigint").alias("n_before"), F.col("na").cast("bigint").alias("n_after"),
        F.col("mb").alias("mean_before"), F.col("ma").alias("mean_after"),
        "t_stat", "welch_df", "significant", "direction", "effect")


def _with_normality(long: DataFrame) -> DataFrame:
    """Adds the normality test of each series and ``is_normal``.

    Three equal values or more are not normal; others are undecided (null) below eight.
    """
    tested = with_anderson_darling(long, "xs", "mean", "deviation", "ad_statistic", "ad_p_value")
    constant = (F.col("n") >= 3) & ~varies("xs")
    return tested.withColumn("is_normal", F.when(constant, F.lit(False)).otherwise(F.col("ad_p_value") >= NORMALITY_ALPHA))


def reprice_normality(fact: DataFrame) -> DataFrame:
    """Whether a repricing's daily cleaned values look normal (Anderson-Darling, 5 %).

    Uses all days of the window. Fewer than eight values: undecided (null),
    except that three or more equal ones are not normal.
    """
    return _with_normality(_long(_moments(fact, series=True, shape=True), series=True, shape=True)).select(
        "product_code", "current_price_date", "metric", F.col("n").cast("bigint").alias("n"),
        F.when(varies("xs"), F.col("skew")).alias("skewness"), F.when(varies("xs"), F.col("kurt")).alias("excess_kurtosis"),
        "ad_statistic", "ad_p_value", "is_normal")


def verdict(direction: Column, effect: Column) -> Column:
    d = (F.when(direction == "up", F.lit(PRICE_UP)).when(direction == "down", F.lit(PRICE_DOWN))
         .otherwise(F.lit("")))
    e = (F.when(effect == "positive", F.lit(EFFECT_POSITIVE))
         .when(effect == "negative", F.lit(EFFECT_NEGATIVE)).otherwise(F.lit(EFFECT_UNKNOWN)))
    return F.concat(d, e)


def ttest_results(fact: DataFrame) -> DataFrame:
    """One row per repricing: verdict text and normality flag per metric.

    Verdicts and normality flags are both functions of what is gathered per repricing, so they come from one aggregation, pivoted back to one row.
    """
    per = _with_normality(_tested(fact, series=True)).select("product_code", "current_price_date", "metric",
                    verdict(F.col("direction"), F.col("effect")).alias("conclusion"),
                    "is_normal")
    # The three metric rows of a repricing come from one input row, so this
    # regrouping reads rows already partitioned by the same key.
    return per.groupBy("product_code", "current_price_date").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("conclusion"))).alias(f"tt_string_conclusion_{m}")
          for m in ("sales", "profit", "revenue")],
        *[F.max(F.when(F.col("metric") == m, F.col("is_normal"))).alias(f"norm_usage_{m}")
          for m in ("sales", "profit", "revenue")])


def conclusions_long(results: DataFrame) -> DataFrame:
    """One row per repricing and metric with its verdict text."""
    return results.select("product_code", "current_price_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"tt_string_conclusion_{m}").alias("conclusion"))
        for m in ("sales", "revenue", "profit")])).alias("r")).select(
        "product_code", "current_price_date", "r.metric", "r.conclusion")


def ttest_sunburst(results: DataFrame, selected: DataFrame) -> DataFrame:
    """Verdict counts per metric over the selected repricings that were tested."""
    chosen = results.join(selected.select("product_code", "current_price_date"),
                          ["product_code", "current_price_date"], "left_semi")
    return (conclusions_long(chosen).groupBy("metric", "conclusion")
            .agg(F.count(F.lit(1)).alias("repricings")))


def verdict_rings(tests: DataFrame, selected: DataFrame) -> DataFrame:
    """Selected repricings per metric, price direction and effect, for nested rings.

    ``ring`` 1 counts per metric, 2 also per direction, 3 also per effect. Columns
    that a ring doesn't use are null, and so is the direction of an unchanged or unknown price.
    """
    chosen = tests.join(selected.select("product_code", "current_price_date"), ["product_code", "current_price_date"], "left_semi")
    metric, direction, effect = (F.col(c) for c in ("metric", "direction", "effect"))
    ring = F.lit(3) - F.grouping("direction") - F.grouping("effect")
    return chosen.groupingSets([[metric], [metric, direction], [metric, direction, effect]], metric, direction, effect).agg(
        ring.cast("int").alias("ring"), F.count(F.lit(1)).alias("repricings")).select("ring", "metric", "direction", "effect", "repricings")


def reprice_p_values(fact: DataFrame) -> DataFrame:
    """Repricings and metrics that could be tested, with the two-sided p-value of their t statistic."""
    return reprice_ttest(fact).where("t_stat IS NOT NULL").select(
        "product_code", "current_price_date", "metric", "direction", "effect", t_p_value("t_stat", "welch_df").alias("p_value"))


def verdict_false_discovery(tests: DataFrame) -> DataFrame:
    """Verdicts that hold when false alarms among all tests of a metric are kept to 5 % (Benjamini-Hochberg).

    Ranks over all tests come from slices of the p-values: counts before a slice
    and the least value after it are running results over the few slices, and
    ranks within one are counted there. Equal p-values are one row until the end.
    """
    sliced = tests.groupBy("metric", "p_value").agg(F.count("*").alias("n")).withColumn(
        "slice", F.floor(F.log(F.greatest("p_value", F.lit(1e-300))) * P_SLICES))
    metric = Window.partitionBy("metric").orderBy("slice")
    within = Window.partitionBy("metric", "slice").orderBy("p_value")
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    sizes = sliced.groupBy("metric", "slice").agg(F.sum("n").alias("size")).select(
        "metric", "slice", F.coalesce(F.sum("size").over(metric.rowsBetween(*earlier)), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy("metric")).alias("m"))
    rank = F.col("before") + F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, 0))
    ranked = sliced.join(sizes, ["metric", "slice"]).select("metric", "slice", "p_value", (F.col("m") * F.col("p_value") / rank).alias("ratio"))
    least_after = ranked.groupBy("metric", "slice").agg(F.min("ratio").alias("least")).select(
        "metric", "slice", F.min("least").over(metric.rowsBetween(*later)).alias("least_after"))
    adjusted = ranked.join(least_after, ["metric", "slice"]).select(
        "metric", "p_value",
        F.least(F.lit(1.0), F.min("ratio").over(within.rowsBetween(0, Window.unboundedFollowing)), "least_after").alias("adjusted_p"))
    return tests.join(adjusted, ["metric", "p_value"]).select(
        "product_code", "current_price_date", "metric", "direction", "effect", "p_value", "adjusted_p",
        (F.col("adjusted_p") <= FALSE_DISCOVERY_RATE).alias("holds"))


def algorithm_effect_summary(results: DataFrame, fact: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Verdict counts per pricing algorithm, metric and conclusion.

    A repricing belongs to every algorithm named by a decision dated to its
    day for any product the fact holds under its code, once per name; with
    no named decision it belongs to null.
    """
    code_products = (fact.where(F.col("product_code").isNotNull())
                     .select("product_code", "product_id").distinct())
    named = (algorithms.where(F.col("algorithm_name").isNotNull())
             .select("product_id", "current_price_date", "algorithm_name").distinct())
    names = (code_products.join(named, "product_id")
             .select("product_code", "current_price_date", "algorithm_name").distinct())
    tagged = results.join(names, ["product_code", "current_price_date"], "left")
    return (_conclusions_long_with(tagged).groupBy("algorithm_name", "metric", "conclusion")
            .agg(F.count(F.lit(1)).alias("repricings")))


def _conclusions_long_with(df: DataFrame) -> DataFrame:
    return df.select("algorithm_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"tt_string_conclusion_{m}").alias("conclusion"))
        for m in ("sales", "revenue", "profit")])).alias("r")).select("algorithm_name", "r.metric",
                                                                     "r.conclusion")
