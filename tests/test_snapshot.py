"""Snapshot refresh and load: versions, restarts, missing tables."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.plans import jobs
from pricelens.plans.refresh import refresh_snapshot
from pricelens.plans.workspace import Workspace
from pricelens.session import input_fingerprint
from pricelens.sources import snapshot
from pricelens.sources.schemas import SOURCES
from pricelens.sources.tables import MissingTableError


@pytest.fixture(scope="module")
def refreshed(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="pricelens-snap-")
    counts = {r["table_name"]: r["row_count"] for r in refresh_snapshot(spark, sf_tiny, root).collect()}
    return root, counts


def test_all_tables_written_and_typed(spark, refreshed):
    root, counts = refreshed
    report = {r["table_name"]: (r["present"], r["row_count"])
              for r in snapshot.snapshot_report(spark, root).collect()}
    assert set(report) == set(counts)
    for table, n in counts.items():
        assert report[table] == (True, n)
    fact = snapshot.read_table(spark, root, "sales_and_coeffs")
    assert dict(fact.dtypes)["date"] == "date"
    assert dict(fact.dtypes)["product_code"] == "string"
    stamp = snapshot.read_table(spark, root, "write_date").first()["write_date"]
    assert stamp == dt.datetime(2024, 2, 1)


def test_rerun_with_same_parameters_commits_nothing_new(spark, sf_tiny, refreshed):
    root, counts = refreshed
    before = spark.read.parquet(f"{root}/_commits").count()
    again = {r["table_name"]: r["row_count"] for r in refresh_snapshot(spark, sf_tiny, root).collect()}
    assert again == counts
    assert spark.read.parquet(f"{root}/_commits").count() == before


def test_restart_after_partial_refresh_completes_it(spark, sf_tiny):
    root = tempfile.mkdtemp(prefix="pricelens-snap-")
    assert snapshot.read_table(spark, root, "sales_and_coeffs") is None
    with pytest.raises(MissingTableError):
        snapshot.load_snapshot(spark, root)
    # A refresh that stopped after its first table: only the fact is committed.
    version = snapshot.snapshot_version(
        "2024-02-01", dt.datetime(2024, 2, 1), input_fingerprint(spark, *(f"{sf_tiny}/{t}.parquet" for t in SOURCES)))
    snapshot.write_table(spark, root, "sales_and_coeffs", Workspace(spark, sf_tiny).fact_plan(), version)
    with pytest.raises(MissingTableError) as err:
        snapshot.load_snapshot(spark, root)
    assert err.value.table == "hierarchy"
    done = {r["table_name"]: r["row_count"] for r in refresh_snapshot(spark, sf_tiny, root).collect()}
    full = refresh_snapshot(spark, sf_tiny, tempfile.mkdtemp(prefix="pricelens-snap-"))
    assert done == {r["table_name"]: r["row_count"] for r in full.collect()}


def test_optional_tables_may_be_absent(spark, sf_tiny, refreshed):
    src_root, _ = refreshed
    root = tempfile.mkdtemp(prefix="pricelens-snap-")
    for table in snapshot.REQUIRED_SNAPSHOT_TABLES:
        snapshot.write_table(spark, root, table, snapshot.read_table(spark, src_root, table), "v1")
    report = {r["table_name"]: (r["present"], r["row_count"])
              for r in snapshot.snapshot_report(spark, root).collect()}
    assert report["t_test_results"] == (False, 0)
    assert report["k_metrics_new"] == (False, 0)
    assert report["hierarchy"][0] is True


def test_readers_take_the_latest_committed_version(spark, sf_tiny, refreshed):
    src_root, _ = refreshed
    root = tempfile.mkdtemp(prefix="pricelens-snap-")
    h = snapshot.read_table(spark, src_root, "hierarchy")
    snapshot.write_table(spark, root, "hierarchy", h, "v1")
    snapshot.write_table(spark, root, "hierarchy", h.where(F.col("name_2").isNull()), "v2")
    assert snapshot.read_table(spark, root, "hierarchy").count() == h.where(F.col("name_2").isNull()).count()


def _shown(spark, root):
    return {t: r["write_date"] if t == "write_date" else None for t, df in snapshot.load_snapshot(spark, root).items()
            for r in [df.first() if t == "write_date" else {}]}, set(
                v for v, _ in snapshot.current_versions(spark, root).values())


def test_readers_keep_the_previous_refresh_until_all_tables_are_written(spark, sf_tiny, monkeypatch):
    root = tempfile.mkdtemp(prefix="pricelens-snap-")
    write = snapshot.write_table

    def stop_at(table):
        def write_or_stop(spark, root, name, *rest):
            if name == table:
                raise RuntimeError("stopped")
            return write(spark, root, name, *rest)
        monkeypatch.setattr(snapshot, "write_table", write_or_stop)

    stop_at("t_test_results")
    with pytest.raises(RuntimeError):
        refresh_snapshot(spark, sf_tiny, root, "2023-10-01")
    with pytest.raises(MissingTableError):
        snapshot.load_snapshot(spark, root)
    monkeypatch.setattr(snapshot, "write_table", write)
    refresh_snapshot(spark, sf_tiny, root, "2023-10-01")
    first = _shown(spark, root)
    assert len(first[0]) == 7 and len(first[1]) == 1 and first[0]["write_date"] == dt.datetime(2023, 10, 1)

    stop_at("k_metrics_new")
    with pytest.raises(RuntimeError):
        refresh_snapshot(spark, sf_tiny, root, "2024-02-01")
    assert _shown(spark, root) == first
    monkeypatch.setattr(snapshot, "write_table", write)
    refresh_snapshot(spark, sf_tiny, root, "2024-02-01")
    assert _shown(spark, root)[0]["write_date"] == dt.datetime(2024, 2, 1)

    snapshot.roll_back(spark, root)
    assert _shown(spark, root) == first
    turns = len(snapshot.refreshes(spark, root))
    snapshot.roll_back(spark, root, dt.date(2023, 10, 1))
    assert len(snapshot.refreshes(spark, root)) == turns
    with pytest.raises(ValueError):
        snapshot.roll_back(spark, root, dt.date(2020, 1, 1))


def test_rollback_job_ends_at_the_first_refresh(spark, sf_tiny):
    rows = jobs.snapshot_rollback(spark, sf_tiny).collect()
    assert {r["as_of"] for r in rows} == {dt.date(2023, 10, 1)} and len(rows) == 7
    fact = {r["table_name"]: r["row_count"] for r in rows}["sales_and_coeffs"]
    assert fact == jobs.sales_and_coeffs(spark, sf_tiny, as_of="2023-10-01").count()


def test_table_jobs_have_bounded_tasks(spark):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    with snapshot.bounded_tasks(spark):
        assert spark.conf.get(setting) == snapshot.TASK_BYTES
    assert spark.conf.get(setting) == before
    spark.conf.set(setting, "8MB")
    try:
        with snapshot.bounded_tasks(spark):
            assert spark.conf.get(setting) == "8MB"
        assert spark.conf.get(setting) == "8MB"
    finally:
        spark.conf.unset(setting)


def test_shuffles_have_more_parts_for_larger_sources(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with snapshot.bounded_tasks(spark, 1 << 30):
        assert spark.conf.get(setting) == "256"
    assert spark.conf.get(setting, None) is None
