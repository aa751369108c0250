"""The snapshot refresh: extract the fact and dimensions, derive tests and smoothed metrics.

Order matters: the fact is written first, and the t-test results and the
smoothed-metric table are derived from the written fact, so all three
describe the same extract.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import smoothing, ttest
from ..operators.register import DEFAULT_AS_OF, SaleRules
from ..session import input_fingerprint, path_key, shared_dir
from ..sources import snapshot
from ..sources.schemas import SNAPSHOT_TABLES, SOURCES
from .workspace import Workspace


def default_root(spark: SparkSession, data_dir: str) -> str:
    return shared_dir(spark, "pricelens", "snapshot", path_key(data_dir.rstrip("/")))


def refresh_snapshot(spark: SparkSession, data_dir: str, root: str,
                     as_of: str | dt.date = DEFAULT_AS_OF,
                     run_time: dt.datetime | None = None) -> DataFrame:
    """Write all seven snapshot tables; returns (table_name, row_count).

    ``run_time`` is the stamp written to ``write_date``; it defaults to the
    start of the as-of day. A rerun with the same parameters over unchanged
    source files completes or reuses what is written; changed files make a new
    version. Either way readers find the result once all seven tables are written,
    and the previous refresh until then.
    """
    if run_time is None:
        run_time = dt.datetime.fromisoformat(str(as_of)[:10])
    version = snapshot.snapshot_version(
        as_of, run_time, input_fingerprint(spark, *(f"{data_dir}/{name}.parquet" for name in SOURCES)))
    ws = Workspace(spark, data_dir, SaleRules(as_of=str(as_of)[:10]))
    done = snapshot.committed_in_version(spark, root, version)
    if not snapshot.refreshes(spark, root):
        # From now on readers don't take single tables, only what makes up a whole refresh.
        written = snapshot.latest_versions(spark, root)
        whole = set(written) == set(SNAPSHOT_TABLES) and len({v for v, _ in written.values()}) == 1
        snapshot.show(spark, root, written if whole else {}, None)
    counts: dict[str, int] = {}

    with snapshot.bounded_tasks(spark, ws.source_bytes):
        counts["sales_and_coeffs"] = snapshot.write_table(spark, root, "sales_and_coeffs",
                                                          ws.fact_plan(), version, done)
        fact = snapshot.read_version(spark, root, "sales_and_coeffs", version)
        counts["hierarchy"] = snapshot.write_table(spark, root, "hierarchy", ws.hierarchy, version, done)
        counts["algorithms_reprices"] = snapshot.write_table(spark, root, "algorithms_reprices",
                                                             ws.algorithms, version, done)
        counts["assortment_status_products"] = snapshot.write_table(
            spark, root, "assortment_status_products", ws.status, version, done)
        stamp = spark.createDataFrame([(run_time,)], "write_date timestamp_ntz")
        counts["write_date"] = snapshot.write_table(spark, root, "write_date", stamp, version, done)
        counts["t_test_results"] = snapshot.write_table(spark, root, "t_test_results",
                                                        ttest.ttest_results(fact), version, done)
        counts["k_metrics_new"] = snapshot.write_table(spark, root, "k_metrics_new",
                                                       smoothing.k_metrics_new(fact), version, done)
    snapshot.show(spark, root, {t: (version, n) for t, n in counts.items()}, dt.date.fromisoformat(str(as_of)[:10]))
    return spark.createDataFrame([(t, counts[t]) for t in SNAPSHOT_TABLES],
                                 "table_name string, row_count long")


def snapshot_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the snapshot at ``root``; without a location, refresh and load the source folder's own."""
    if root is None:
        root = default_root(spark, data_dir)
        refresh_snapshot(spark, data_dir, root)
    return snapshot.snapshot_report(spark, root)


def snapshot_rollback(spark: SparkSession, data_dir: str, root: str, as_of_before: str | dt.date,
                      as_of: str | dt.date = DEFAULT_AS_OF, run_time: dt.datetime | None = None) -> DataFrame:
    """Refresh for two dates, go back to the first, and list the tables that a reader finds then."""
    for day in (as_of_before, as_of):
        refresh_snapshot(spark, data_dir, root, day, run_time)
    snapshot.roll_back(spark, root, dt.date.fromisoformat(str(as_of_before)[:10]))
    shown = snapshot.refreshes(spark, root)[-1]["as_of"]
    rows = [(t, shown, df.count()) for t, df in snapshot.load_snapshot(spark, root).items()]
    return spark.createDataFrame(rows, "table_name string, as_of date, row_count long")
