"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (the register has one
# product with a tenth of all lines and a few very large buyers) and turns
# joins into broadcasts only when the measured side is small.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Materialised intermediate tables, streaming checkpoints and default
    snapshot locations live here, so every executor can reach them and they
    survive the loss of any single machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that materialise tables"
        )
    base = base.rstrip("/")
    return "/".join([base, *[p.strip("/") for p in parts if p]])


def has_shared_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def path_key(*values: object) -> str:
    """Short stable hash used to name folders after their inputs."""
    text = "|".join(str(v) for v in values)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


#: Part of the names of stored state. Raise it when a change makes stored tables unreadable or wrong.
STATE_VERSION = 4


def input_files(spark: SparkSession, *paths: str) -> list[tuple[str, int, int]]:
    """Name, size and time of change of each file under some paths.

    Read from the file system's listing, so it costs no job and works on any store.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    seen = []
    for path in paths:
        location = jvm.org.apache.hadoop.fs.Path(path)
        store = location.getFileSystem(conf)
        if not store.exists(location):
            continue
        files = store.listFiles(location, True)
        while files.hasNext():
            file = files.next()
            seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return seen


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short hash of the files under some paths: names, sizes and times of change."""
    return path_key(*sorted(input_files(spark, *paths)))
