"""Report jobs: each takes a session and a source folder and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters default
to the usual dashboard state (no filters, data as of 2024-02-01); ``as_of``
ends the analysed period, and each job documents its other parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (audits, dims, distribution, effects, market, register, seasonality, selection, smoothing, timeline,
                         ttest, windows)
from ..operators import fact as fact_ops
from ..operators.selection import FilterSpec
from ..streaming import register_stream
from . import refresh
from .workspace import FILE_ROWS, Workspace


def _ws(spark: SparkSession, data_dir: str, as_of: str) -> Workspace:
    return Workspace.of(spark, data_dir, register.SaleRules(as_of=as_of))


# ---- register and fact -----------------------------------------------------

def sales_normalized(spark: SparkSession, data_dir: str,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Current, qualifying register lines with normalised quantity and money."""
    return _ws(spark, data_dir, as_of).normalized


def reprice_interval_join(spark: SparkSession, data_dir: str,
                          as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Every qualifying line paired with each repricing window containing it."""
    return _ws(spark, data_dir, as_of).pairs


def daily_reprice_sales(spark: SparkSession, data_dir: str,
                        as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Daily sums of matched lines per product, day and repricing."""
    return _ws(spark, data_dir, as_of).daily


def sales_and_coeffs(spark: SparkSession, data_dir: str,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """The daily fact around each repricing, cleaned of weekly seasonality."""
    return _ws(spark, data_dir, as_of).fact


def fact_by_product(spark: SparkSession, data_dir: str, max_rows: int = FILE_ROWS,
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """The fact written in buckets by product; rows and data files per product."""
    return fact_ops.rows_and_files(_ws(spark, data_dir, as_of).fact_by_product(max_rows))


def register_exclusions(spark: SparkSession, data_dir: str,
                        as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Current register lines left out of the fact, with the first failing rule."""
    ws = _ws(spark, data_dir, as_of)
    return ws.publish("register_exclusions", register.register_exclusions(ws.src.sales_register, ws.rules))


def register_lateness(spark: SparkSession, data_dir: str,
                      as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Delay between business time and write time of current lines, bucketed."""
    return register.register_lateness(_ws(spark, data_dir, as_of).src.sales_register)


def duplicate_source_rows(spark: SparkSession, data_dir: str,
                          as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Repeated rows and superseded versions in the raw sources."""
    src = _ws(spark, data_dir, as_of).src
    return register.duplicate_source_rows(src.sales_register, src.price_change_coefficients,
                                          src.pricing_final)


def overlapping_window_lines(spark: SparkSession, data_dir: str,
                             as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Lines counted in more than one repricing window of their product."""
    ws = _ws(spark, data_dir, as_of)
    return windows.overlapping_window_lines(ws.normalized, ws.reprices)


def repricings_without_sales(spark: SparkSession, data_dir: str,
                             as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Repricings with no qualifying sale in their window."""
    ws = _ws(spark, data_dir, as_of)
    return windows.repricings_without_sales(ws.reprices, ws.fact)


def seasonality_gaps(spark: SparkSession, data_dir: str,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Fact rows whose seasonal factor defaulted to 1, per reason."""
    ws = _ws(spark, data_dir, as_of)
    return fact_ops.seasonality_gaps(ws.fact, ws.src.weekly_seasonality)


# ---- dimensions --------------------------------------------------------------

def category_hierarchy(spark: SparkSession, data_dir: str,
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """The category tree as department plus deepest known name."""
    ws = _ws(spark, data_dir, as_of)
    return ws.publish("hierarchy", ws.hierarchy)


def department_list(spark: SparkSession, data_dir: str,
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Distinct departments with their number of categories."""
    return dims.department_list(_ws(spark, data_dir, as_of).hierarchy)


def assortment_status(spark: SparkSession, data_dir: str,
                      as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Products with a known assortment status as class A-D."""
    ws = _ws(spark, data_dir, as_of)
    return ws.publish("assortment_status_products", ws.status)


def status_values(spark: SparkSession, data_dir: str,
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Assortment classes available for choice, ranked."""
    return dims.status_values(_ws(spark, data_dir, as_of).status)


def algorithm_reprices(spark: SparkSession, data_dir: str,
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Pricing decisions with algorithm, dated to the day the price applies."""
    ws = _ws(spark, data_dir, as_of)
    return ws.publish("algorithms_reprices", ws.algorithms)


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the analysis year with weekday (Monday 0)."""
    return dims.calendar(spark)


def sales_with_calendar(spark: SparkSession, data_dir: str,
                        as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """The fact with weekday and category path."""
    ws = _ws(spark, data_dir, as_of)
    return dims.sales_with_calendar(ws.fact, ws.hierarchy)


# ---- distributions -----------------------------------------------------------

def coefficient_slice(spark: SparkSession, data_dir: str,
                      as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Change coefficients of every repricing with sales."""
    return distribution.coefficient_slice(_ws(spark, data_dir, as_of).fact)


def variation_coefficients(spark: SparkSession, data_dir: str,
                           as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Variation coefficients of every repricing with sales."""
    return distribution.variation_coefficients(_ws(spark, data_dir, as_of).fact)


def coefficient_histogram(spark: SparkSession, data_dir: str,
                          as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Counts and shares of the change coefficients in 101 fixed bins."""
    return distribution.coefficient_histogram(coefficient_slice(spark, data_dir, as_of=as_of))


def zero_indicators(spark: SparkSession, data_dir: str,
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Counts of zero change coefficients (each, only one, all three)."""
    return distribution.zero_indicators(coefficient_slice(spark, data_dir, as_of=as_of))


def zero_share_table(spark: SparkSession, data_dir: str,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Zero coefficients per coefficient with shares of all repricings."""
    return distribution.zero_share_table(coefficient_slice(spark, data_dir, as_of=as_of))


def coefficient_limits(spark: SparkSession, data_dir: str,
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Smallest and largest value of each change coefficient."""
    return distribution.coefficient_limits(_ws(spark, data_dir, as_of).fact)


def approx_coefficient_quantiles(spark: SparkSession, data_dir: str,
                                 as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Approximate quantiles of each change coefficient."""
    return distribution.approx_coefficient_quantiles(coefficient_slice(spark, data_dir, as_of=as_of))


def approx_product_counters(spark: SparkSession, data_dir: str,
                            as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct products with sales per department."""
    return distribution.approx_product_counters(sales_with_calendar(spark, data_dir, as_of=as_of))


def _selected_slice(spark: SparkSession, data_dir: str, spec: FilterSpec,
                    fact: DataFrame | None = None,
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    ws = _ws(spark, data_dir, as_of)
    base = distribution.coefficient_slice(fact if fact is not None else ws.fact)
    chosen = reprice_list(spark, data_dir, spec, as_of=as_of).select("product_code", "current_price_date")
    return base.join(chosen, ["product_code", "current_price_date"], "left_semi")


def filtered_distribution(spark: SparkSession, data_dir: str,
                          spec: FilterSpec = selection.EXAMPLE_THRESHOLDS,
                          as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Histogram of the change coefficients over the selected repricings.

    Default selection: sales coefficient at least 10 after a price cut.
    """
    return distribution.coefficient_histogram(_selected_slice(spark, data_dir, spec, as_of=as_of))


def selection_zero_share(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                         as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Zero-coefficient table over the selected repricings."""
    return distribution.zero_share_table(_selected_slice(spark, data_dir, spec, as_of=as_of))


def _both_metrics(spark: SparkSession, data_dir: str, spec: FilterSpec, build,
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    ws = _ws(spark, data_dir, as_of)
    old = build(_selected_slice(spark, data_dir, spec, as_of=as_of)).withColumn("metric", F.lit("old"))
    new = build(_selected_slice(spark, data_dir, spec, ws.k_metrics, as_of=as_of)).withColumn("metric", F.lit("new"))
    out = old.unionByName(new)
    return out.select("metric", *[c for c in out.columns if c != "metric"])


def new_metric_distribution(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                            as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Histogram of the old and the new (smoothed) coefficients over the selection."""
    return _both_metrics(spark, data_dir, spec, distribution.coefficient_histogram, as_of=as_of)


def new_metric_zero_share(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                          as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Zero-share table of the old and the new coefficients over the selection."""
    return _both_metrics(spark, data_dir, spec, distribution.zero_share_table, as_of=as_of)


# ---- selection ----------------------------------------------------------------

def reprice_threshold_filter(spark: SparkSession, data_dir: str,
                             spec: FilterSpec = selection.EXAMPLE_THRESHOLDS,
                             as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Repricings meeting coefficient and price-change thresholds."""
    return selection.reprice_threshold_filter(_ws(spark, data_dir, as_of).fact, spec)


def price_range_filter(spark: SparkSession, data_dir: str, lo: float | None = None,
                       hi: float | None = None,
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Products with a repricing whose new price lies in [lo, hi]."""
    return selection.price_range_filter(_ws(spark, data_dir, as_of).fact, lo, hi)


def status_filter(spark: SparkSession, data_dir: str, classes: tuple[str, ...] = (),
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Products whose assortment class is chosen (all when none is)."""
    return selection.status_filter(_ws(spark, data_dir, as_of).status, classes)


def hierarchy_filter(spark: SparkSession, data_dir: str, levels: dict | None = None,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Categories matching the chosen names at up to four levels."""
    return selection.hierarchy_filter(_ws(spark, data_dir, as_of).hierarchy, levels or {})


def hierarchy_facets(spark: SparkSession, data_dir: str, levels: dict | None = None,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Cascading option lists of the four hierarchy levels."""
    ws = _ws(spark, data_dir, as_of)
    return selection.hierarchy_facets(ws.hierarchy, selection.hierarchy_filter(ws.hierarchy, levels or {}))


def reprice_list(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                 as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Repricings matching every active filter."""
    ws = _ws(spark, data_dir, as_of)
    return selection.reprice_list(ws.reprice_index, ws.hierarchy, ws.status, spec)


def selection_option_counts(spark: SparkSession, data_dir: str, spec: FilterSpec = selection.EXAMPLE_OPTIONS,
                            as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Repricings that each category and class option would leave, given the other choices."""
    ws = _ws(spark, data_dir, as_of)
    return selection.selection_option_counts(ws.reprice_index, ws.hierarchy, ws.status, spec)


def matching_product_codes(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                           as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Codes offered under the selection with their matching repricings."""
    return selection.matching_product_codes(reprice_list(spark, data_dir, spec, as_of=as_of))


def product_counters(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Matching products beside all products of the fact."""
    return selection.product_counters(reprice_list(spark, data_dir, spec, as_of=as_of), _ws(spark, data_dir, as_of).fact)


def price_bounds(spark: SparkSession, data_dir: str,
                 as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Lowest and highest new price over the fact."""
    return selection.price_bounds(_ws(spark, data_dir, as_of).fact)


def default_product_code(spark: SparkSession, data_dir: str,
                         as_of: str = register.DEFAULT_AS_OF) -> str | None:
    """The product a per-product view opens on: the one with most fact rows."""
    ws = _ws(spark, data_dir, as_of)
    return ws.once("busiest_product_code", lambda: timeline.busiest_product_code(ws.fact))


def _code(spark: SparkSession, data_dir: str, product_code: str | None,
          as_of: str = register.DEFAULT_AS_OF) -> str:
    code = product_code if product_code is not None else default_product_code(spark, data_dir, as_of=as_of)
    return code if code is not None else ""


def product_id_lookup(spark: SparkSession, data_dir: str, product_code: str | None = None,
                      as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Internal product ids behind a product code."""
    return selection.product_id_lookup(_ws(spark, data_dir, as_of).fact, _code(spark, data_dir, product_code, as_of=as_of))


def reprice_options(spark: SparkSession, data_dir: str, product_code: str | None = None,
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Labelled repricing dates of one product."""
    return selection.reprice_options(_ws(spark, data_dir, as_of).fact, _code(spark, data_dir, product_code, as_of=as_of))


def reprice_date_filter(spark: SparkSession, data_dir: str, product_code: str | None = None,
                        dates: list | None = None,
                        as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Daily rows of one product for chosen repricing dates."""
    return selection.reprice_date_filter(_ws(spark, data_dir, as_of).fact, _code(spark, data_dir, product_code, as_of=as_of),
                                         dates)


def date_window_filter(spark: SparkSession, data_dir: str, start=None, end=None,
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Fact rows inside a closed date window."""
    return selection.date_window_filter(_ws(spark, data_dir, as_of).fact, start, end)


DEFAULT_ALGORITHMS = ["Конкурентный", "Ручной"]


def algorithm_filter(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Fact repricings decided by one of the chosen pricing algorithms."""
    ws = _ws(spark, data_dir, as_of)
    return selection.algorithm_filter(ws.fact, ws.algorithms,
                                      DEFAULT_ALGORITHMS if names is None else names)


def selection_all_zero(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Selected repricings with all three change coefficients at zero, for the old and the new metric."""
    ws = _ws(spark, data_dir, as_of)
    return distribution.selection_all_zero(reprice_list(spark, data_dir, spec, as_of=as_of), {
        "old": distribution.coefficient_slice(ws.fact), "new": distribution.coefficient_slice(ws.k_metrics)})


def algorithm_window_sales(spark: SparkSession, data_dir: str, start="2023-03-01", end="2023-08-31",
                           names: list[str] | None = None,
                           as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Fact rows of a date window for repricings made by chosen pricing algorithms."""
    ws = _ws(spark, data_dir, as_of)
    return selection.algorithm_window_sales(ws.fact, ws.algorithms, start, end,
                                            DEFAULT_ALGORITHMS if names is None else names)


# ---- per-product views -----------------------------------------------------------

def product_timeline(spark: SparkSession, data_dir: str, product_code: str | None = None,
                     spec: FilterSpec = FilterSpec(),
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Daily rows of one product, flagged where its repricing is selected."""
    code = _code(spark, data_dir, product_code, as_of=as_of)
    return timeline.product_timeline(_ws(spark, data_dir, as_of).fact, reprice_list(spark, data_dir, spec, as_of=as_of), code)


def timeline_series(spark: SparkSession, data_dir: str, product_code: str | None = None,
                    spec: FilterSpec = FilterSpec(),
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Chart-ready daily series of one product."""
    return timeline.timeline_series(product_timeline(spark, data_dir, product_code, spec, as_of=as_of))


def timeline_series_smoothed(spark: SparkSession, data_dir: str, product_code: str | None = None,
                             as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Smoothed daily series of one product."""
    return timeline.timeline_series_smoothed(_ws(spark, data_dir, as_of).k_metrics,
                                             _code(spark, data_dir, product_code, as_of=as_of))


def reprice_markers(spark: SparkSession, data_dir: str,
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Annotation values of the timeline charts per repricing."""
    return timeline.reprice_markers(_ws(spark, data_dir, as_of).fact)


def new_metric_markers(spark: SparkSession, data_dir: str,
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Annotation values of the new-metric timeline charts per repricing."""
    return timeline.new_metric_markers(_ws(spark, data_dir, as_of).fact)


def reprice_comparison(spark: SparkSession, data_dir: str, product_code: str | None = None,
                       dates: list | str | None = timeline.FIRST_AND_LAST,
                       as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Both timeline charts' data of one product for picked repricing dates."""
    return timeline.reprice_comparison(_ws(spark, data_dir, as_of).fact,
                                       _code(spark, data_dir, product_code, as_of=as_of), dates)


def product_reprice_card(spark: SparkSession, data_dir: str, product_code: str | None = None,
                         as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Card of one product with its tested repricings."""
    ws = _ws(spark, data_dir, as_of)
    return timeline.product_reprice_card(ws.fact, ws.ttest, _code(spark, data_dir, product_code, as_of=as_of))


def reprices_per_product(spark: SparkSession, data_dir: str,
                         as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Repricings, sale days and repricing span per product."""
    return timeline.reprices_per_product(_ws(spark, data_dir, as_of).fact)


# ---- smoothing and tests -----------------------------------------------------------

def rolling_means(spark: SparkSession, data_dir: str,
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Three-row trailing moving means per product-repricing series."""
    return smoothing.rolling_means(_ws(spark, data_dir, as_of).fact_by_product())


def k_metrics_new(spark: SparkSession, data_dir: str,
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """The smoothed-metric table."""
    return _ws(spark, data_dir, as_of).k_metrics


def rolling_coefficients(spark: SparkSession, data_dir: str,
                         as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Coefficients recomputed on the smoothed series, one row per series."""
    return smoothing.rolling_coefficients(_ws(spark, data_dir, as_of).k_metrics)


def reprice_ttest(spark: SparkSession, data_dir: str,
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Welch t-test details per repricing and metric."""
    return ttest.reprice_ttest(_ws(spark, data_dir, as_of).fact)


def reprice_normality(spark: SparkSession, data_dir: str,
                      as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Normality of the daily values per repricing and metric."""
    return ttest.reprice_normality(_ws(spark, data_dir, as_of).fact)


def ttest_results(spark: SparkSession, data_dir: str,
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Verdict strings and normality flags per repricing."""
    return _ws(spark, data_dir, as_of).ttest


def ttest_sunburst(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                   as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Verdict counts per metric over the selected repricings."""
    return ttest.ttest_sunburst(_ws(spark, data_dir, as_of).ttest, reprice_list(spark, data_dir, spec, as_of=as_of))


def verdict_rings(spark: SparkSession, data_dir: str, spec: FilterSpec = FilterSpec(),
                  as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Selected repricings per metric, price direction and effect, as nested rings."""
    return ttest.verdict_rings(ttest.reprice_ttest(_ws(spark, data_dir, as_of).fact), reprice_list(spark, data_dir, spec, as_of=as_of))


def verdict_false_discovery(spark: SparkSession, data_dir: str,
                            as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Verdicts that still hold once false alarms among all tested repricings are kept to 5 %."""
    ws = _ws(spark, data_dir, as_of)
    return ttest.verdict_false_discovery(ws.publish("reprice_p_values", ttest.reprice_p_values(ws.fact)))


def algorithm_effect_summary(spark: SparkSession, data_dir: str,
                             as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Verdict counts per pricing algorithm."""
    ws = _ws(spark, data_dir, as_of)
    return ttest.algorithm_effect_summary(ws.ttest, ws.fact, ws.algorithms)


# ---- effects of repricing ------------------------------------------------------------

def reprice_scorecard(spark: SparkSession, data_dir: str,
                      as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Everything known about each repricing in one wide table."""
    ws = _ws(spark, data_dir, as_of)
    return ws.publish("reprice_scorecard", effects.reprice_scorecard(
        ws.fact, smoothing.rolling_coefficients(ws.k_metrics), ws.ttest, ws.hierarchy, ws.status, ws.algorithms, as_of))


def category_effect_summary(spark: SparkSession, data_dir: str,
                            as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Effects of raised and lowered prices at every level of the category tree."""
    ws = _ws(spark, data_dir, as_of)
    return effects.category_effect_summary(ttest.reprice_ttest(ws.fact), ws.fact, ws.hierarchy)


def price_elasticity(spark: SparkSession, data_dir: str,
                     as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """How strongly the quantity sold responds to price changes, per category."""
    return effects.price_elasticity(_ws(spark, data_dir, as_of).fact)


def market_adjusted_effect(spark: SparkSession, data_dir: str,
                           as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Change of sales after each repricing beside products of the department whose price stayed."""
    ws = _ws(spark, data_dir, as_of)
    return market.market_adjusted_effect(ws.normalized, ws.reprices, ws.src.products, ws.hierarchy, as_of)


def shelf_price_check(spark: SparkSession, data_dir: str,
                      as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Prices that buyers paid beside the price in force, to find repricings that never reached the shelf."""
    ws = _ws(spark, data_dir, as_of)
    return market.shelf_price_check(register.qualifying_lines(ws.src.sales_register, ws.rules), ws.reprices, as_of)


def verdict_changes(spark: SparkSession, data_dir: str, as_of_before: str = "2023-10-01",
                    as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Verdicts that changed, appeared or vanished since an earlier report date."""
    return effects.verdict_changes(_ws(spark, data_dir, as_of_before).ttest, _ws(spark, data_dir, as_of).ttest)


def seasonality_factors(spark: SparkSession, data_dir: str,
                        as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Weekly seasonal factors per category from the sales, in the form of the seasonality source table."""
    ws = _ws(spark, data_dir, as_of)
    return ws.publish("weekly_seasonality", seasonality.seasonality_factors(ws.normalized, ws.src.products, ws.rules))


# ---- audits -----------------------------------------------------------------------

def reference_integrity_report(spark: SparkSession, data_dir: str,
                               as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Rows whose references point at nothing, per check."""
    s = _ws(spark, data_dir, as_of).src
    return audits.reference_integrity_report(s.sales_register, s.counterparty, s.products,
                                             s.price_change_coefficients, s.category_dim,
                                             s.weekly_seasonality, s.pricing_final, s.pricing_types)


def reprice_chain_check(spark: SparkSession, data_dir: str,
                        as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Repricings disagreeing with their product's previous repricing."""
    return audits.reprice_chain_check(_ws(spark, data_dir, as_of).src.price_change_coefficients)


# ---- snapshot and streams -------------------------------------------------------------

def snapshot_refresh(spark: SparkSession, data_dir: str, as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Write the seven snapshot tables; one row per table with its row count."""
    return refresh.refresh_snapshot(spark, data_dir, refresh.default_root(spark, data_dir), as_of)


def snapshot_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the snapshot with declared types; presence and rows per table.

    ``root`` is a snapshot's location, which is only read. Without it the source
    folder's own snapshot is refreshed first.
    """
    return refresh.snapshot_load(spark, data_dir, root)


def snapshot_rollback(spark: SparkSession, data_dir: str, as_of_before: str = "2023-10-01", as_of: str = register.DEFAULT_AS_OF,
                      run_time: dt.datetime | None = None) -> DataFrame:
    """Refresh a snapshot of its own for two dates and take it back to the first; its tables as found then."""
    return refresh.snapshot_rollback(spark, data_dir, refresh.default_root(spark, data_dir) + "-rollback", as_of_before, as_of, run_time)


def register_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register kept from the register read as a stream."""
    return register_stream.register_current_version(spark, data_dir)


def daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily qualifying sales per product kept from the register stream."""
    return register_stream.daily_sales_stream(spark, data_dir)


def fact_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily repricing fact kept from the register stream."""
    return register_stream.fact_incremental_upsert(spark, data_dir)


def reprice_coefficients_recompute(spark: SparkSession, data_dir: str,
                                   as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Change and variation coefficients recomputed from the register, beside the stored ones."""
    return audits.reprice_coefficients_recompute(_ws(spark, data_dir, as_of).fact)


def weekday_sales_profile(spark: SparkSession, data_dir: str,
                          as_of: str = register.DEFAULT_AS_OF) -> DataFrame:
    """Cleaned sales by department and weekday."""
    return dims.weekday_sales_profile(sales_with_calendar(spark, data_dir, as_of=as_of))
