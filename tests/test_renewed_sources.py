"""Sources as they look in use: a register in many files, and extracts that are renewed in place."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from pricelens.operators import register as reg
from pricelens.plans import jobs
from pricelens.sources.tables import load_sources
from pricelens.streaming.register_stream import RegisterPipeline

from .frames import assert_same_rows, spark_result


@pytest.fixture
def extract(odd_dir, tmp_path):
    """A copy of the odd tables whose register is a folder of three part files."""
    folder = tmp_path / "extract"
    shutil.copytree(odd_dir, folder, copy_function=shutil.copyfile)
    for path in [folder, *folder.rglob("*")]:
        os.chmod(path, 0o755)
    table = pq.read_table(folder / "sales_register.parquet")
    os.remove(folder / "sales_register.parquet")
    os.mkdir(folder / "sales_register.parquet")
    for i in range(3):
        size = -(-table.num_rows // 3)
        pq.write_table(table.slice(i * size, size), folder / "sales_register.parquet" / f"part-{i}.parquet")
    return str(folder)


def test_streams_read_a_register_of_many_files(spark, extract, tmp_path):
    from pricelens.streaming import register_stream as streams

    current = streams.register_current_version(spark, extract, str(tmp_path / "register"))
    assert_same_rows(spark_result(current), spark_result(reg.current_lines(load_sources(spark, extract).sales_register)))
    fact = streams.fact_incremental_upsert(spark, extract, str(tmp_path / "fact"))
    expected = jobs.sales_and_coeffs(spark, extract)
    assert_same_rows(spark_result(fact.select(expected.columns)), spark_result(expected))


def test_a_changed_register_file_is_an_error(spark, extract, tmp_path):
    from pricelens.streaming import register_stream as streams

    streams.register_current_version(spark, extract, str(tmp_path / "state"))
    part = f"{extract}/sales_register.parquet/part-1.parquet"
    pq.write_table(pq.read_table(part).slice(0, 5), part)
    with pytest.raises(ValueError, match="part-1"):
        streams.register_current_version(spark, extract, str(tmp_path / "state"))


def test_compaction_after_new_files_loses_no_line(spark, extract, tmp_path):
    arrived = tmp_path / "arrived"
    arrived.mkdir()
    pipe = RegisterPipeline(spark, str(tmp_path / "state"), load_sources(spark, extract), "register", register_buckets=2)
    for i in range(3):
        shutil.copyfile(f"{extract}/sales_register.parquet/part-{i}.parquet", arrived / f"part-{i}.parquet")
        pipe.run(str(arrived))
        pipe.compact_register()
    expected = spark_result(reg.current_lines(load_sources(spark, extract).sales_register))
    assert_same_rows(spark_result(pipe.current_register()), expected)


def test_renewed_extract_gives_new_results(spark, extract, tmp_path):
    before = jobs.sales_and_coeffs(spark, extract).count()
    root = str(tmp_path / "snapshot")
    from pricelens.plans.refresh import refresh_snapshot

    counted = {r[0]: r[1] for r in refresh_snapshot(spark, extract, root).collect()}
    assert counted["sales_and_coeffs"] == before
    os.remove(f"{extract}/sales_register.parquet/part-2.parquet")
    after = jobs.sales_and_coeffs(spark, extract).count()
    assert after < before
    counted = {r[0]: r[1] for r in refresh_snapshot(spark, extract, root).collect()}
    assert counted["sales_and_coeffs"] == after
    report = {r["table_name"]: r["row_count"] for r in jobs.snapshot_load(spark, extract, root).collect()}
    assert report == counted


def test_report_date_ends_the_analysed_period(spark, odd_dir):
    early = jobs.sales_and_coeffs(spark, odd_dir, as_of="2023-06-01")
    assert 0 < early.count() < jobs.sales_and_coeffs(spark, odd_dir).count()
    assert str(early.agg({"date": "max"}).first()[0]) <= "2023-06-01"
