"""The stream-maintained tables end equal to the batch results.

The register of the odd tables is split into files that arrive out of
order: re-posted versions may come before the versions they replace, and
exact repeats land in different files.
"""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.operators import register as reg
from pricelens.operators import windows
from pricelens.plans import jobs
from pricelens.sources import snapshot
from pricelens.sources.tables import load_sources
from pricelens.streaming.register_stream import RegisterPipeline

from .frames import assert_same_rows, spark_result

N_FILES = 3
# Coarse partitions keep the small test tables in few files.
GRAIN = {"register_buckets": 4, "product_buckets": 2, "days_per_partition": 61}


def _split_register(odd_dir: str, out_dir: str) -> list[str]:
    table = pq.read_table(os.path.join(odd_dir, "sales_register.parquet"))
    df = table.to_pandas()
    # Newest versions first, so earlier versions arrive late; hash spreads copies.
    df = df.sort_values("recorded_at", ascending=False).reset_index(drop=True)
    files = []
    for i in range(N_FILES):
        part = df.iloc[i::N_FILES]
        path = os.path.join(out_dir, f"sales_register_{i:02d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=table.schema, preserve_index=False), path)
        files.append(path)
    return files


@pytest.fixture(scope="module")
def streamed(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="pricelens-stream-")
    arrived = os.path.join(work, "arrived")
    pending = os.path.join(work, "pending")
    os.makedirs(arrived)
    os.makedirs(pending)
    files = _split_register(odd_dir, pending)
    root = os.path.join(work, "tables")
    sources = load_sources(spark, odd_dir)
    # First run sees one file, then stops.
    for f in files[:1]:
        shutil.move(f, arrived)
    RegisterPipeline(spark, root, sources, "fact", **GRAIN).run(arrived, "sales_register_*.parquet", 1)
    # The rest arrive; a new run resumes from the checkpoint.
    for f in files[1:]:
        shutil.move(f, arrived)
    pipe = RegisterPipeline(spark, root, sources, "fact", **GRAIN)
    pipe.run(arrived, "sales_register_*.parquet", 1)
    return pipe


def test_register_is_current_version(spark, odd_dir, streamed):
    src = load_sources(spark, odd_dir)
    assert_same_rows(spark_result(streamed.current_register()),
                     spark_result(reg.current_lines(src.sales_register)))


def test_daily_totals_match_batch(spark, odd_dir, streamed):
    lines = jobs.sales_normalized(spark, odd_dir)
    expected = windows.daily_line_totals(lines).select("product_id", "date", "lines", *windows.MEASURES)
    actual = streamed.daily.rows().select("product_id", "date", "lines", *windows.MEASURES)
    assert_same_rows(spark_result(actual), spark_result(expected))


def test_fact_matches_batch(spark, odd_dir, streamed):
    expected = jobs.sales_and_coeffs(spark, odd_dir)
    actual = streamed.fact.rows()
    assert_same_rows(spark_result(actual.select(expected.columns)), spark_result(expected))


def test_replayed_last_batch_changes_nothing(spark, streamed):
    before = spark_result(streamed.fact.rows())
    last = spark.read.parquet(streamed.log.path).agg(F.max("batch_id")).first()[0]
    # A batch replayed after a failure reuses its staged plan and copies; the
    # input passed here is ignored because the plan is already recorded.
    empty = streamed.register.rows().where(F.lit(False))
    streamed.process_batch(empty, last)
    assert_same_rows(spark_result(streamed.fact.rows()), before)


def test_compaction_keeps_current_versions_only(spark, odd_dir, streamed):
    before = spark_result(streamed.current_register())
    streamed.compact_register()
    assert_same_rows(spark_result(streamed.current_register()), before)
    assert streamed.register.rows().count() == len(before[1])


@pytest.mark.parametrize("job", ["register_current_version", "daily_sales_stream", "fact_incremental_upsert"])
def test_register_in_one_file_or_in_a_folder(spark, odd_dir, job):
    folder = tempfile.mkdtemp(prefix="pricelens-parts-")
    for name in os.listdir(odd_dir):
        if name != "sales_register.parquet":
            os.symlink(os.path.join(odd_dir, name), os.path.join(folder, name))
    os.makedirs(os.path.join(folder, "sales_register.parquet"))
    _split_register(odd_dir, os.path.join(folder, "sales_register.parquet"))
    assert_same_rows(spark_result(getattr(jobs, job)(spark, folder)), spark_result(getattr(jobs, job)(spark, odd_dir)))


def test_first_batch_is_written_once_and_replaces_a_stopped_one(spark, odd_dir):
    src, root = load_sources(spark, odd_dir), tempfile.mkdtemp(prefix="pricelens-first-")
    pipe = RegisterPipeline(spark, root, src, "fact", **GRAIN)
    # A stopped first run left sales of a day that the repeated one doesn't hold.
    day = F.lit("2023-06-01 12:00:00").cast("timestamp_ntz")
    pipe._load(src.sales_register.limit(50).withColumn("period", day))
    sold = src.sales_register.where("period < '2023-03-01'")
    pipe.process_batch(sold, 0)
    assert not os.path.exists(os.path.join(root, "_staging"))
    assert_same_rows(spark_result(pipe.current_register()), spark_result(reg.current_lines(sold)))
    totals = windows.daily_line_totals(reg.sales_normalized(sold, src.counterparty))
    assert_same_rows(spark_result(pipe.daily.rows()), spark_result(totals.select(pipe.daily.rows().columns)))


def test_files_of_a_failed_run_may_be_replaced(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="pricelens-replaced-")
    path = os.path.join(folder, "sales_register.parquet")
    table = pq.read_table(os.path.join(odd_dir, "sales_register.parquet"))
    pq.write_table(table.slice(0, 10), path)
    pipe = RegisterPipeline(spark, os.path.join(folder, "tables"), load_sources(spark, odd_dir), "register", **GRAIN)
    process, pipe.process_batch = pipe.process_batch, lambda batch, number: 1 / 0
    with pytest.raises(Exception, match="ZeroDivisionError"):
        pipe.run(path)
    pq.write_table(table.slice(0, 20), path)
    pipe.process_batch = process
    pipe.run(path)
    pq.write_table(table, path)
    with pytest.raises(ValueError, match="changed after it was processed"):
        pipe.run(path)


def test_first_batch_has_tasks_that_follow_the_register(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(snapshot, "SOURCE_BYTES_PER_PART", 1000)
    path, setting = os.path.join(odd_dir, "sales_register.parquet"), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    pipe = RegisterPipeline(spark, tempfile.mkdtemp(prefix="pricelens-parts-"), load_sources(spark, odd_dir), "daily", **GRAIN)
    parts = []
    pipe.process_batch = lambda batch, number: parts.append((batch.sparkSession.conf.get(setting), spark.conf.get(setting)))
    pipe.run(path)
    assert parts == [(str(-(-os.path.getsize(path) // 1000)),) * 2]
