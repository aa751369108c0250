"""Physical plans keep the properties the jobs are designed for."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from pricelens.operators import register, selection, ttest
from pricelens.plans import jobs
from pricelens.plans.workspace import Workspace
from pricelens.sources.tables import load_sources

BATCH_REPORTS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and name not in {"snapshot_refresh", "snapshot_load", "snapshot_rollback", "register_current_version",
                     "daily_sales_stream", "fact_incremental_upsert", "default_product_code"}
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_product_view_prunes_and_pushes(spark, sf_tiny):
    plan = _plan(jobs.reprice_date_filter(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(product_code), EqualTo(product_code," in plan


def test_fact_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = _plan(jobs.coefficient_histogram(spark, sf_tiny))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("sum_sale" not in line and "name:" not in line for line in scans)


def test_series_of_the_fact_by_product_need_no_shuffle(spark, sf_tiny):
    jobs.fact_by_product(spark, sf_tiny)
    assert "Exchange" not in _plan(jobs.rolling_means(spark, sf_tiny))


def test_one_product_is_read_from_one_bucket(spark, sf_tiny):
    fact = Workspace.of(spark, sf_tiny).fact_by_product(max_rows=50)
    product = fact.first()["product_id"]
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(setting, "false")  # the plan names the buckets only of bucketed scans
    plan = _plan(fact.where(F.col("product_id") == product))
    spark.conf.unset(setting)
    selected, buckets = re.search(r"SelectedBucketsCount: (\d+) out of (\d+)", plan).groups()
    assert int(selected) == 1 < int(buckets)


def test_selections_do_not_scan_the_daily_fact(spark, sf_tiny):
    plan = _plan(jobs.reprice_list(spark, sf_tiny, selection.EXAMPLE_THRESHOLDS))
    assert "reprice_index" in plan and "sales_and_coeffs" not in plan


def test_lines_that_do_not_count_are_judged_before_the_shuffle(spark, sf_tiny):
    lines = register.qualifying_lines(load_sources(spark, sf_tiny).sales_register)
    above, _ = _plan(lines.select("recorder_id", "quantity")).split("Exchange", 1)
    assert "recorder_type" not in above
