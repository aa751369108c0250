"""User selections: thresholds, category levels, assortment classes, price range.

A selection is an immutable :class:`FilterSpec`; every function returns a new
lazy DataFrame, so concurrent users never share state. Dimension tables used
as filters (the category tree, the class list) are fixed in size and are
broadcast; filters on the fact become semi-joins that never add rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_lit

THRESHOLD_COLUMNS = ("koef_change_sale", "koef_change_revenue", "koef_change_profit", "delta_price")
AT_MOST, ABOUT, AT_LEAST, ANY = 1, 2, 3, 4
ABOUT_TOLERANCE = 0.05
LEVELS = ("department_name", "name_2", "name_3", "name_4")


@dataclass(frozen=True)
class Threshold:
    """A condition on one column: at most (1), about (2), at least (3), none (4)."""

    value: float | str | None
    mode: int | None

    def condition(self, x: Column) -> Column | None:
        if self.mode not in (AT_MOST, ABOUT, AT_LEAST) or self.value is None:
            return None
        v = F.lit(0.0 if self.value == "" else float(self.value))
        if self.mode == AT_MOST:
            test = x <= v
        elif self.mode == AT_LEAST:
            test = x >= v
        else:
            test = F.abs(x - v) <= F.lit(ABOUT_TOLERANCE)
        # Spark orders NaN above every number; a NaN coefficient fails any test.
        return F.coalesce(~F.isnan(x) & test, F.lit(False))


@dataclass(frozen=True)
class FilterSpec:
    """Everything a user can choose; defaults impose nothing."""

    thresholds: tuple[tuple[str, Threshold], ...] = ()
    levels: tuple[tuple[str, tuple[str, ...]], ...] = ()
    classes: tuple[str, ...] = ()
    price_lo: float | None = None
    price_hi: float | None = None

    @staticmethod
    def of(thresholds: dict[str, tuple] | None = None, levels: dict[str, list[str]] | None = None,
           classes: list[str] | None = None, price_lo: float | None = None,
           price_hi: float | None = None) -> "FilterSpec":
        th = tuple((c, Threshold(*v)) for c, v in (thresholds or {}).items())
        lv = tuple((k, tuple(v)) for k, v in (levels or {}).items() if v)
        return FilterSpec(th, lv, tuple(classes or ()), price_lo, price_hi)


# Selections used by default: for option counts, strongly risen sales of two classes;
# for the distribution of matching repricings, strongly risen sales after a price cut.
EXAMPLE_OPTIONS = FilterSpec.of(thresholds={"koef_change_sale": (10, AT_LEAST)}, classes=["A", "C"])
EXAMPLE_THRESHOLDS = FilterSpec.of(thresholds={"koef_change_sale": (10, AT_LEAST),
                                               "delta_price": (0, AT_MOST)})


def threshold_condition(spec: FilterSpec) -> Column | None:
    if unknown := [c for c, _ in spec.thresholds if c not in THRESHOLD_COLUMNS]:
        raise ValueError(f"no thresholds on {', '.join(unknown)}; possible are {', '.join(THRESHOLD_COLUMNS)}")
    conds = [t.condition(F.col(c)) for c, t in spec.thresholds]
    conds = [c for c in conds if c is not None]
    return reduce(lambda a, b: a & b, conds) if conds else None


def reprice_threshold_filter(fact: DataFrame, spec: FilterSpec = FilterSpec()) -> DataFrame:
    """Distinct (code, repricing, category) of fact rows meeting all thresholds."""
    coded = fact.where(F.col("product_code").isNotNull())
    cond = threshold_condition(spec)
    if cond is not None:
        coded = coded.where(cond)
    return (coded.select("product_code", "current_price_date", "category_id").distinct()
            .select("product_code", "current_price_date", F.lit(True).alias("reprice_flag"),
                    "category_id"))


def price_range_filter(fact: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Distinct (price, code) of repricings whose new price lies in [lo, hi].

    A missing bound defaults to the fact's own minimum or maximum price, which
    no row can fall outside, so it adds no condition.
    """
    coded = fact.where(F.col("product_code").isNotNull())
    if lo is not None:
        coded = coded.where(F.col("current_price") >= F.lit(float(lo)))
    if hi is not None:
        coded = coded.where(F.col("current_price") <= F.lit(float(hi)))
    return coded.select("current_price", "product_code").distinct()


def status_filter(status: DataFrame, classes: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Classified products whose class is chosen; no choice keeps all."""
    return status.where(F.col("class_product").isin(*classes)) if classes else status


def hierarchy_filter(hierarchy: DataFrame, levels: dict | tuple = ()) -> DataFrame:
    """Categories whose value at each chosen level is in that level's list."""
    items = levels.items() if isinstance(levels, dict) else levels
    out = hierarchy
    for level, values in items:
        if values:
            out = out.where(F.col(level).isin(*values))
    return out


def hierarchy_facets(hierarchy: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cascading option lists of the four levels, in numeric-prefix order.

    Level k+1 offers the values of rows sharing their level-k value with some
    chosen row (null equal to null); null options are dropped.
    """
    h = hierarchy
    f = F.broadcast(chosen.select(*LEVELS))

    def via(parent: str, child: str) -> DataFrame:
        return (h.join(f, h[parent].eqNullSafe(f[parent]), "left_semi")
                .select(F.lit(child).alias("level"), F.col(child).alias("value")))

    opts = (h.select(F.lit("department_name").alias("level"), F.col("department_name").alias("value"))
            .unionByName(via("department_name", "name_2"))
            .unionByName(via("name_2", "name_3"))
            .unionByName(via("name_3", "name_4"))
            .where(F.col("value").isNotNull()).distinct())
    numeric = F.substring("value", 1, 2).rlike("^[0-9]{2}$")
    w = Window.partitionBy("level").orderBy(
        F.when(numeric, 0).otherwise(1),
        F.when(numeric, F.substring("value", 1, 2).cast("int")),
        "value")
    return opts.select("level", "value", F.row_number().over(w).cast("int").alias("sort_rank"))


def reprice_index(fact: DataFrame) -> DataFrame:
    """The fact's repricings with every column that filters use, without its days.

    The filters of this module give the same on it as on the fact.
    """
    return fact.where(F.col("product_code").isNotNull()).select(
        "product_code", "current_price_date", "product_id", "category_id", "current_price", *THRESHOLD_COLUMNS).distinct()


def selection_option_counts(index: DataFrame, hierarchy: DataFrame, status: DataFrame, spec: FilterSpec = FilterSpec()) -> DataFrame:
    """Repricings that each option of the category and class filters would leave, the other choices kept.

    Category options are looked up once for all four levels: a category counts for its
    name at one level if the choices at the other three admit it.
    """
    chosen = dict(spec.levels)

    def admitted(*but: str) -> DataFrame:
        return hierarchy_filter(hierarchy, {k: v for k, v in chosen.items() if k not in but})

    names = reduce(DataFrame.union, [admitted(level).where(F.col(level).isNotNull()).select(
        "category_id", F.lit(level).alias("filter_name"), F.col(level).alias("value")) for level in LEVELS])
    priced = price_range_filter(index, spec.price_lo, spec.price_hi).select("product_code").distinct()
    base = reprice_threshold_filter(index, spec).join(priced, "product_code", "left_semi").select(
        "product_code", "current_price_date", "category_id")
    by_name = (base.join(status_filter(status, spec.classes), "product_code", "left_semi").join(F.broadcast(names), "category_id")
               .select("filter_name", "value", "product_code", "current_price_date"))
    by_class = (base.join(F.broadcast(admitted().select("category_id")), "category_id", "left_semi")
                .join(status.select("product_code", F.col("class_product").alias("value")).distinct(), "product_code")
                .select(F.lit("class_product").alias("filter_name"), "value", "product_code", "current_price_date"))
    counts = by_name.union(by_class).distinct().groupBy("filter_name", "value").agg(F.count(F.lit(1)).alias("repricings"))
    names_offered = [(level, F.col(level)) for level in LEVELS]
    options = hierarchy.select(F.explode(F.array(*(F.struct(F.lit(f).alias("filter_name"), v.alias("value")) for f, v in names_offered))).alias("o"))
    classes = hierarchy.sparkSession.createDataFrame([("class_product", c) for c in "ABCD"], "filter_name string, value string")
    offered = options.select("o.*").where(F.col("value").isNotNull()).distinct().union(classes)
    return offered.join(counts, ["filter_name", "value"], "left").select(
        "filter_name", "value", F.coalesce("repricings", F.lit(0)).cast("bigint").alias("repricings"))


def reprice_list(fact: DataFrame, hierarchy: DataFrame, status: DataFrame,
                 spec: FilterSpec = FilterSpec()) -> DataFrame:
    """Repricings matching every active filter at once.

    One row per (product_code, repricing). ``current_price`` is the
    repricing's own price when it lies in the range, else the product's
    lowest in-range price; product_id and class come from the code's
    classified product with the smallest id.
    """
    thr = reprice_threshold_filter(fact, spec)
    cats = hierarchy_filter(hierarchy, spec.levels).select("category_id")
    thr = thr.join(F.broadcast(cats), "category_id", "left_semi")
    keys = thr.select("product_code", "current_price_date").distinct()

    st = status_filter(status, spec.classes)
    st = (st.groupBy("product_code")
          .agg(F.min_by(F.struct("product_id", "class_product"), F.col("product_id")).alias("s"))
          .select("product_code", "s.product_id", "s.class_product"))

    in_range = price_range_filter(fact, spec.price_lo, spec.price_hi)
    lowest = in_range.groupBy("product_code").agg(F.min("current_price").alias("lowest_price"))

    own = (fact.where(F.col("product_code").isNotNull())
           .groupBy("product_code", "current_price_date")
           .agg(F.min_by("current_price", F.col("product_id")).alias("own_price")))
    in_lo = F.lit(True) if spec.price_lo is None else F.col("own_price") >= F.lit(float(spec.price_lo))
    in_hi = F.lit(True) if spec.price_hi is None else F.col("own_price") <= F.lit(float(spec.price_hi))

    out = (keys.join(st, "product_code").join(lowest, "product_code")
           .join(own, ["product_code", "current_price_date"], "left"))
    price = F.when(F.col("own_price").isNotNull() & in_lo & in_hi, F.col("own_price")) \
        .otherwise(F.col("lowest_price"))
    return out.select("product_code", "current_price_date", F.lit(True).alias("reprice_flag"),
                      "product_id", "class_product", price.alias("current_price"))


def matching_product_codes(selected: DataFrame) -> DataFrame:
    """Codes offered under the selection, with their number of matching repricings."""
    return selected.groupBy("product_code").agg(F.count(F.lit(1)).alias("repricings"))


def product_counters(selected: DataFrame, fact: DataFrame) -> DataFrame:
    """Matching products beside all products the fact holds (one row)."""
    m = selected.agg(F.countDistinct("product_code").alias("matching_products"))
    t = fact.agg(F.countDistinct("product_code").alias("total_products"))
    return m.crossJoin(t)


def price_bounds(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("current_price").alias("min_price"), F.max("current_price").alias("max_price"))


def product_id_lookup(fact: DataFrame, product_code: str) -> DataFrame:
    """Internal product ids behind a code, compared as exact text."""
    return fact.where(F.col("product_code") == F.lit(product_code)).select("product_id").distinct()


def reprice_options(fact: DataFrame, product_code: str) -> DataFrame:
    """Repricing dates of one product as labelled options."""
    dates = (fact.where(F.col("product_code") == F.lit(product_code))
             .select(F.col("current_price_date").alias("value")).distinct())
    return dates.select("value", F.concat(F.lit("Переоценка "),
                                          F.date_format("value", "yyyy-MM-dd")).alias("label"))


FILTER_COLUMNS = ["product_id", "product_code", "date", "current_price_date", "current_price",
                  "count_sale", "sum_sale_clean", "cost_price_clean", "clean_count_sale",
                  "fact_revenue_clean", "fact_profit_clean"]


def reprice_date_filter(fact: DataFrame, product_code: str,
                        dates: list[str | dt.date] | None = None) -> DataFrame:
    """Daily rows of one product for chosen repricing dates (all when absent)."""
    rows = fact.where(F.col("product_code") == F.lit(product_code))
    if dates is not None:
        rows = rows.where(F.col("current_price_date").isin(*[date_lit(d) for d in dates])) \
            if dates else rows.where(F.lit(False))
    return rows.select(*FILTER_COLUMNS)


def date_window_filter(fact: DataFrame, start: str | dt.date | None = None,
                       end: str | dt.date | None = None) -> DataFrame:
    """Fact rows with start ≤ date ≤ end; a missing bound is the data's own edge."""
    rows = fact
    if start is not None:
        rows = rows.where(F.col("date") >= date_lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= date_lit(end))
    return rows.select(*FILTER_COLUMNS)


def algorithm_filter(fact: DataFrame, algorithms: DataFrame, names: list[str]) -> DataFrame:
    """Fact repricings with a pricing decision of a chosen algorithm on the same day."""
    if not names:
        return fact.select("product_id", "current_price_date").where(F.lit(False))
    chosen = (algorithms.where(F.col("algorithm_name").isin(*names))
              .select("product_id", "current_price_date").distinct())
    return (fact.select("product_id", "current_price_date").distinct()
            .join(chosen, ["product_id", "current_price_date"], "left_semi"))


def algorithm_window_sales(fact: DataFrame, algorithms: DataFrame, start: str | dt.date | None,
                           end: str | dt.date | None, names: list[str]) -> DataFrame:
    """Fact rows of a closed date window whose repricing a chosen algorithm decided, once per algorithm."""
    chosen = (algorithms.where(F.col("algorithm_name").isin(*names) if names else F.lit(False))
              .select("product_id", "current_price_date", "algorithm_name").distinct())
    return date_window_filter(fact, start, end).join(chosen, ["product_id", "current_price_date"]).select(
        "product_id", "date", "current_price_date", "algorithm_name", "product_code", "current_price", "count_sale",
        "sum_sale_clean", "cost_price_clean", "clean_count_sale", "fact_revenue_clean", "fact_profit_clean")
