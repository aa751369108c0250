"""Where operators keep tables and files that several executors read."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the location set in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder
    of its own; a cluster session without it is an error, since executors could
    not see each other's files.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        master = context.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="pricelens-shared-")
        context.setCheckpointDir(base)
    return f"{base.rstrip('/')}/pricelens-llm/{name}-{uuid.uuid4().hex}"


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside hand Python workers at most ``rows`` rows at once, for rows that are large or grow there."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialise(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared location and read it back, which cuts its lineage."""
    spark = frame.sparkSession
    path = shared_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
