"""A source extract and the tables derived from it, built once per session.

The daily fact is the base of nearly every report. It is computed from the
register once, written as Parquet under the shared checkpoint folder (which
also cuts the long lineage back to the raw register) and read back for every
report, so reports scan a compact, column-pruned table instead of
re-running the register pipeline.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import dims, fact as fact_ops, register, selection, smoothing, ttest, windows
from ..operators.register import SaleRules
from ..session import STATE_VERSION, has_shared_dir, input_files, input_fingerprint, path_key, shared_dir
from ..sources import snapshot
from ..sources.schemas import SOURCES
from ..sources.tables import Sources, load_sources

#: Rows of a data file of the fact by product, and its most buckets.
FILE_ROWS, MOST_BUCKETS = 50_000, 4096

_CACHE: dict[tuple, "Workspace"] = {}
_LOCK = threading.Lock()


class Workspace:
    """Lazily built tables of one source folder under one set of sale rules."""

    def __init__(self, spark: SparkSession, data_dir: str, rules: SaleRules = SaleRules()):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules
        self._build_lock = threading.RLock()
        self._built: dict[str, object] = {}
        self.inputs = ""

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, rules: SaleRules = SaleRules()) -> "Workspace":
        """The session's workspace for this folder and rules.

        Built on first use, and anew when a source table's files have changed.
        """
        key = (spark.sparkContext.applicationId, id(spark), data_dir.rstrip("/"), rules)
        inputs = input_fingerprint(spark, *(f"{data_dir}/{name}.parquet" for name in SOURCES))
        with _LOCK:
            ws = _CACHE.get(key)
            if ws is None or ws.inputs != inputs:
                ws = _CACHE[key] = cls(spark, data_dir, rules)
                ws.inputs = inputs
        return ws

    @cached_property
    def src(self) -> Sources:
        return load_sources(self.spark, self.data_dir)

    @cached_property
    def source_bytes(self) -> int:
        """Size of the source tables' files."""
        return sum(size for _, size, _ in input_files(self.spark, *(f"{self.data_dir}/{name}.parquet" for name in SOURCES)))

    # ---- register ---------------------------------------------------------

    @property
    def normalized(self) -> DataFrame:
        return register.sales_normalized(self.src.sales_register, self.src.counterparty, self.rules)

    @property
    def reprices(self) -> DataFrame:
        return windows.reprice_events(self.src.price_change_coefficients)

    @property
    def pairs(self) -> DataFrame:
        return windows.reprice_interval_join(self.normalized, self.reprices)

    @property
    def daily(self) -> DataFrame:
        return windows.daily_reprice_sales(self.normalized, self.reprices)

    def fact_plan(self) -> DataFrame:
        """The daily fact as a plan over the sources (not materialised)."""
        return fact_ops.sales_and_coeffs(self.daily, self.src.products,
                                         self.src.weekly_seasonality)

    def once(self, name: str, build):
        """Build a value (usually a materialised table) at most once, even with concurrent callers."""
        with self._build_lock:
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    @property
    def tables_root(self) -> str:
        """Where the result tables of this source folder and these rules are kept."""
        return shared_dir(self.spark, "pricelens", "tables", path_key(self.data_dir.rstrip("/"), self.rules))

    def publish(self, name: str, plan: DataFrame) -> DataFrame:
        """Write ``plan`` as the current version of a result table and read it back (cuts the lineage).

        Later sessions over unchanged source files read the same version.
        Without a shared checkpoint folder the plan is returned as it is.
        """
        if not has_shared_dir(self.spark):
            return plan
        return self.once(f"table {name}", lambda: snapshot.publish(
            self.spark, self.tables_root, name, plan, path_key(self.inputs, STATE_VERSION), self.source_bytes))

    @property
    def fact(self) -> DataFrame:
        """The materialised daily fact, sorted by product code inside each file.

        Sorting lets Parquet row-group statistics skip most of the file when
        a report asks for one product. Without a shared checkpoint folder the
        fact stays a plan and each report recomputes it.
        """
        return self.once("fact", lambda: self.publish(
            "sales_and_coeffs", self.fact_plan().sortWithinPartitions("product_code", "current_price_date", "date")))

    def fact_by_product(self, max_rows: int = FILE_ROWS) -> DataFrame:
        """The fact in buckets by product: one product is in few files, and its series need no shuffle."""
        if not has_shared_dir(self.spark):
            return self.fact

        def build() -> DataFrame:
            buckets = min(MOST_BUCKETS, max(1, -(-self.fact.count() // max_rows)))
            return snapshot.publish_buckets(self.spark, self.tables_root, "fact_by_product", self.fact, path_key(self.inputs, STATE_VERSION),
                                            "product_id", ["product_id", "current_price_date", "date"], buckets, max_rows)

        return self.once(f"fact by product {max_rows}", build)

    @property
    def reprice_index(self) -> DataFrame:
        """Everything that selections ask of a repricing, once per product and repricing instead of per day."""
        return self.once("reprice_index", lambda: self.publish("reprice_index", selection.reprice_index(self.fact)))

    # ---- dimensions -------------------------------------------------------

    @property
    def hierarchy(self) -> DataFrame:
        return dims.category_hierarchy(self.src.category_dim)

    @property
    def status(self) -> DataFrame:
        return dims.assortment_status(self.src.products)

    @property
    def algorithms(self) -> DataFrame:
        return dims.algorithm_reprices(self.src.pricing_final, self.src.pricing_types)

    # ---- derived marts, materialised like the fact --------------------------

    @property
    def k_metrics(self) -> DataFrame:
        """Smoothed-metric table (moving means, recomputed coefficients)."""
        return self.once("k_metrics_new", lambda: self.publish(
            "k_metrics_new", smoothing.k_metrics_new(self.fact).sortWithinPartitions("product_code")))

    @property
    def ttest(self) -> DataFrame:
        """Verdicts and normality flags per repricing."""
        return self.once("t_test_results", lambda: self.publish(
            "t_test_results", ttest.ttest_results(self.fact)))
