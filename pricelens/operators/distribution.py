"""Distributions of change coefficients: slice, histogram, zero shares, limits, quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.bins import bin_of, bins_table
from ..functions.columns import is_zero, literal_rows, not_zero, real

CHANGE_COEFFICIENTS = ["koef_change_sale", "koef_change_revenue", "koef_change_profit"]
VARIATION_COEFFICIENTS = ["koef_var_sale", "koef_var_revenue", "koef_var_profit"]

# Display labels of the three change coefficients, in table order
# (quantity, profit, revenue).
COEFFICIENT_LABELS = [
    ("koef_change_sale", 'Коэффициент изменения продаж ("КПРОД")'),
    ("koef_change_profit", 'Коэффициент изменения прибыли ("КПРИБ")'),
    ("koef_change_revenue", 'Коэффициент изменения оборота ("КОБ")'),
]


def per_repricing(fact: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (product_code, repricing) with the repricing's values.

    Values are constant within a (product_id, repricing); where a code belongs
    to several products, those of the smallest product_id are taken.
    """
    coded = fact.where(F.col("product_code").isNotNull())
    pick = F.min_by(F.struct(*columns), F.col("product_id")).alias("v")
    return (coded.groupBy("product_code", "current_price_date").agg(pick)
            .select("product_code", "current_price_date", *[F.col(f"v.{c}").alias(c) for c in columns]))


def coefficient_slice(fact: DataFrame) -> DataFrame:
    """Change coefficients per repricing with sales, as carried by the fact."""
    return per_repricing(fact, CHANGE_COEFFICIENTS)


def variation_coefficients(fact: DataFrame) -> DataFrame:
    """Variation coefficients per repricing with sales, as carried by the fact."""
    return per_repricing(fact, VARIATION_COEFFICIENTS)


def _countable(x: Column) -> Column:
    """Values that enter the histogram: not null, NaN, 0 or -inf."""
    return (x.isNotNull() & ~F.isnan(x) & (x != F.lit(0.0)) & (x != F.lit(float("-inf"))))


def coefficient_histogram(slice_: DataFrame, coefficients: list[str] | None = None) -> DataFrame:
    """Counts and shares of the three coefficients in the 101 fixed bins.

    Shares are of all slice rows (zeros and nulls included). The per-bin
    counting is a partial aggregate, so only a few hundred rows are shuffled
    whatever the size of the slice.
    """
    coefficients = coefficients or CHANGE_COEFFICIENTS
    names = ["sales", "revenue", "profit"]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("m"), F.col(c).alias("x"))
                                 for i, c in enumerate(coefficients)])).alias("p")
    long = slice_.select(values).select("p.m", "p.x").where(_countable(F.col("x")))
    counts = (long.groupBy(bin_of(F.col("x")).alias("bin"))
              .agg(*[F.count_if(F.col("m") == i).alias(n) for i, n in enumerate(names)]))
    total = slice_.agg(F.count(F.lit(1)).alias("n"))
    bins = F.broadcast(bins_table(slice_.sparkSession))
    out = bins.join(counts, "bin", "left").crossJoin(F.broadcast(total))
    cols = [F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names]
    pcts = [F.round(F.try_divide(F.lit(100.0) * F.coalesce(F.col(n), F.lit(0)),
                                 F.col("n").cast("double")), 4).alias(f"{n}_pct") for n in names]
    return out.select("bin", "label", *cols, *pcts).orderBy("bin")


def zero_indicators(slice_: DataFrame) -> DataFrame:
    """Counts of zero coefficients: each, only that one, all three; one row.

    A single pass of conditional counts. Null and NaN count as "not zero".
    """
    s, r, p = CHANGE_COEFFICIENTS
    return slice_.agg(
        F.count_if(is_zero(s)).alias("sale_zero"),
        F.count_if(is_zero(r)).alias("revenue_zero"),
        F.count_if(is_zero(p)).alias("profit_zero"),
        F.count_if(is_zero(s) & not_zero(r) & not_zero(p)).alias("sale_zero_only"),
        F.count_if(is_zero(r) & not_zero(s) & not_zero(p)).alias("revenue_zero_only"),
        F.count_if(is_zero(p) & not_zero(s) & not_zero(r)).alias("profit_zero_only"),
        F.count(F.lit(1)).alias("all_reprices_count"),
        F.count_if(is_zero(s) & is_zero(r) & is_zero(p)).alias("all_zero"),
    ).select("*", F.round(F.try_divide(F.lit(100.0) * F.col("all_zero"),
                                       F.col("all_reprices_count").cast("double")), 2)
             .alias("all_zero_pct"))


def selection_all_zero(selected: DataFrame, slices: dict[str, DataFrame]) -> DataFrame:
    """Selected repricings with all three coefficients at zero, one row per named metric.

    A selected repricing without coefficients counts among the repricings only.
    """
    keys = ["product_code", "current_price_date"]
    all_zero = reduce(lambda a, b: a & b, map(is_zero, CHANGE_COEFFICIENTS))
    rows = [selected.select(*keys).distinct().join(slice_, keys, "left").agg(
                F.count(F.lit(1)).alias("repricings"), F.count_if(all_zero).alias("all_zero"))
            .select(F.lit(metric).alias("metric"), "repricings", "all_zero",
                    F.round(F.try_divide(F.lit(100.0) * F.col("all_zero"), F.col("repricings").cast("double")), 2)
                    .alias("all_zero_pct")) for metric, slice_ in slices.items()]
    return reduce(DataFrame.unionByName, rows)


def zero_share_table(slice_: DataFrame, coefficients: list[str] | None = None) -> DataFrame:
    """Per coefficient: repricings with it zero, and with only it zero, with shares."""
    coefficients = coefficients or CHANGE_COEFFICIENTS
    rename = dict(zip(CHANGE_COEFFICIENTS, coefficients))
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CHANGE_COEFFICIENTS:
        others = [o for o in CHANGE_COEFFICIENTS if o != c]
        only = is_zero(rename[c]) & not_zero(rename[others[0]]) & not_zero(rename[others[1]])
        aggs += [F.count_if(is_zero(rename[c])).alias(f"{c}__any"),
                 F.count_if(only).alias(f"{c}__only")]
    wide = slice_.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coefficient"), F.lit(label).alias("label"),
                 F.col(f"{c}__any").alias("any_zero_count"), F.col(f"{c}__only").alias("only_zero_count"))
        for c, label in COEFFICIENT_LABELS])).alias("r")
    long = wide.select("n", rows).select("n", "r.*")

    def pct(c: str) -> Column:
        return F.round(F.try_divide(F.lit(100.0) * F.col(c), F.col("n").cast("double")), 3)

    return long.select("coefficient", "label",
                       F.col("any_zero_count").cast("bigint"), pct("any_zero_count").alias("any_zero_pct"),
                       F.col("only_zero_count").cast("bigint"), pct("only_zero_count").alias("only_zero_pct"),
                       F.col("n").cast("bigint").alias("all_reprices_count"))


def coefficient_limits(fact: DataFrame) -> DataFrame:
    """Smallest and largest value of each change coefficient, NaN and null ignored."""
    aggs = []
    for c in CHANGE_COEFFICIENTS:
        aggs += [F.min(real(c)).alias(f"{c}__min"), F.max(real(c)).alias(f"{c}__max")]
    wide = fact.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coefficient"), F.lit(label).alias("label"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for c, label in COEFFICIENT_LABELS])).alias("r")
    return wide.select(rows).select("r.*")


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_coefficient_quantiles(slice_: DataFrame, quantiles: list[float] | None = None,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the finite values of each change coefficient.

    ``percentile_approx`` returns one of the values with rank error at most
    n / accuracy; it merges per-partition sketches, so no task sees all values.
    """
    qs = quantiles or QUANTILES
    long = slice_.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("coefficient"), F.col(c).alias("x")) for c in CHANGE_COEFFICIENTS]))
        .alias("p")).select("p.*")
    finite = long.where(F.col("x").isNotNull() & ~F.isnan("x")
                        & (F.abs(F.col("x")) != F.lit(float("inf"))))
    agg = finite.groupBy("coefficient").agg(
        F.percentile_approx("x", F.array(*[F.lit(q) for q in qs]), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("n"))
    names = literal_rows(slice_.sparkSession, [(c,) for c in CHANGE_COEFFICIENTS], ["coefficient"])
    full = F.broadcast(names).join(agg, "coefficient", "left")
    qarr = F.array(*[F.lit(q) for q in qs])
    return (full.select("coefficient", F.posexplode(qarr).alias("i", "q"), "vals", "n")
            .select("coefficient", "q",
                    F.when(F.col("vals").isNotNull(), F.element_at("vals", F.col("i") + 1)).alias("value"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def approx_product_counters(sales_calendar: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct products with sales per department (HyperLogLog++)."""
    return (sales_calendar.groupBy("department_name")
            .agg(F.approx_count_distinct("product_code", relative_error).alias("products_approx"),
                 F.count(F.lit(1)).alias("rows_exact")))
