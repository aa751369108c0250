"""The analysis snapshot: seven tables written together and read back typed.

Each table lives in ``<root>/<table>/`` partitioned by ``snapshot_version``.
Writing a version overwrites only that version's partition; once the write
has finished, a row (table, version, rows, time) is appended to
``<root>/_commits``. The version name is derived from the refresh
parameters, so a refresh restarted after a failure skips the tables it had
already committed and completes the rest.

Readers see a refresh only when all its tables are written: one file added to
``<root>/_current`` then names the versions of all seven. Going back to an earlier
refresh adds its versions again. A folder without that list, whose tables were
written one by one, is read by each table's last committed version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import STATE_VERSION, path_key
from .schemas import OPTIONAL_SNAPSHOT_TABLES, REQUIRED_SNAPSHOT_TABLES, SNAPSHOT_TABLES
from .tables import MissingTableError

VERSION_COL = "snapshot_version"
COMMITS_SCHEMA = "table_name string, snapshot_version string, row_count long, committed_at timestamp"
CURRENT_SCHEMA = "turn long, as_of date, table_name string, snapshot_version string, row_count long"


#: Shuffled data that a task of a table's job reads; sorts and joins need about fourteen times as much memory.
TASK_BYTES = "16MB"
#: Source files per part of a shuffle. The register grows to three or four times its file size when shuffled.
SOURCE_BYTES_PER_PART = 4 << 20


@contextmanager
def bounded_tasks(spark: SparkSession, source_bytes: int = 0) -> Iterator[None]:
    """Jobs started inside have tasks of ``TASK_BYTES``, unless the session sets a size of its own.

    Adaptive execution joins small parts of a shuffle but doesn't divide large ones, so
    the number of parts follows ``source_bytes``, the size of the source files. With a
    fixed number, tasks outgrow their memory and write what they sort to disk.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-source_bytes // SOURCE_BYTES_PER_PART))
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts)}
    own = {name: value for name, value in settings.items() if spark.conf.get(name, None) is None}
    for name, value in own.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in own:
            spark.conf.unset(name)


def snapshot_version(as_of: str | dt.date, run_time: dt.datetime, inputs: str) -> str:
    """Version name of a refresh: its stamp, its parameters and the source files it read."""
    return f"{run_time:%Y%m%dT%H%M%S}-{path_key(str(as_of)[:10], inputs, STATE_VERSION)}"


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMITS_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException:
        return None


def committed_rows(spark: SparkSession, root: str, table: str, version: str) -> int | None:
    commits = _commits(spark, root)
    if commits is None:
        return None
    row = (commits.where((F.col("table_name") == table) & (F.col(VERSION_COL) == version))
           .agg(F.max("row_count").alias("n")).first())
    return None if row is None or row["n"] is None else int(row["n"])


def committed_in_version(spark: SparkSession, root: str, version: str) -> dict[str, int]:
    """Tables already committed under ``version``, with their row counts (one small read)."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    rows = (commits.where(F.col(VERSION_COL) == version).groupBy("table_name")
            .agg(F.max("row_count").alias("n")).collect())
    return {r["table_name"]: int(r["n"]) for r in rows}


def write_table(spark: SparkSession, root: str, table: str, df: DataFrame, version: str,
                committed: dict[str, int] | None = None) -> int:
    """Write one table as ``version`` and commit it; a committed version is not rewritten.

    ``committed`` is the result of :func:`committed_in_version` when the caller
    writes several tables of one version.
    """
    done = committed.get(table) if committed is not None else committed_rows(spark, root, table, version)
    if done is not None:
        return done
    schema = SNAPSHOT_TABLES[table]
    out = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    with bounded_tasks(spark):
        (out.withColumn(VERSION_COL, F.lit(version)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION_COL).parquet(f"{root}/{table}"))
    rows = read_version(spark, root, table, version).count()
    commit(spark, root, version, {table: rows})
    return rows


def commit(spark: SparkSession, root: str, version: str, counts: dict[str, int]) -> None:
    """Make ``version`` the current one of some written tables."""
    (spark.createDataFrame([(t, version, n) for t, n in counts.items()],
                           "table_name string, snapshot_version string, row_count long")
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{root}/_commits"))


def read_version(spark: SparkSession, root: str, table: str, version: str) -> DataFrame:
    schema = T.StructType(list(SNAPSHOT_TABLES[table].fields) + [T.StructField(VERSION_COL, T.StringType())])
    return (spark.read.schema(schema).parquet(f"{root}/{table}")
            .where(F.col(VERSION_COL) == version).drop(VERSION_COL))


def latest_versions(spark: SparkSession, root: str) -> dict[str, tuple[str, int]]:
    """Table → (latest committed version, its row count); one small read."""
    commits = _commits(spark, root)
    if commits is None:
        return {}
    latest = (commits.groupBy("table_name")
              .agg(F.max_by(F.struct(VERSION_COL, "row_count"),
                            F.struct("committed_at", VERSION_COL)).alias("v"))
              .collect())
    return {r["table_name"]: (r["v"][VERSION_COL], r["v"]["row_count"]) for r in latest}


def refreshes(spark: SparkSession, root: str) -> list[Row]:
    """What readers have been shown so far, oldest first: ``turn``, ``as_of`` and ``tables`` with version and rows."""
    try:
        shown = spark.read.schema(CURRENT_SCHEMA).parquet(f"{root}/_current")
    except AnalysisException:
        return []
    tables = F.collect_list(F.when(F.col("table_name").isNotNull(), F.struct("table_name", VERSION_COL, "row_count")))
    return shown.groupBy("turn").agg(F.max("as_of").alias("as_of"), tables.alias("tables")).orderBy("turn").collect()


def show(spark: SparkSession, root: str, tables: dict[str, tuple[str, int]], as_of: dt.date | None) -> None:
    """Make these versions of all tables the ones that readers find, in one step.

    Showing again what readers find already changes nothing.
    """
    turns = refreshes(spark, root)
    if turns and (_tables(turns[-1]), turns[-1]["as_of"]) == (tables, as_of):
        return
    turn = turns[-1]["turn"] + 1 if turns else 1
    rows = [(turn, as_of, t, v, n) for t, (v, n) in tables.items()] or [(turn, as_of, None, None, None)]
    spark.createDataFrame(rows, CURRENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_current")


def _tables(shown: Row) -> dict[str, tuple[str, int]]:
    return {r["table_name"]: (r[VERSION_COL], r["row_count"]) for r in shown["tables"]}


def current_versions(spark: SparkSession, root: str) -> dict[str, tuple[str, int]]:
    """Table → (version, row count) as readers find them, all of one refresh."""
    turns = refreshes(spark, root)
    return _tables(turns[-1]) if turns else latest_versions(spark, root)


def roll_back(spark: SparkSession, root: str, as_of: dt.date | None = None) -> None:
    """Take all tables back to the refresh before the current one, or to the last one for ``as_of``.

    Nothing is rewritten. Going back to the refresh that is current changes nothing.
    """
    turns = [t for t in refreshes(spark, root) if t["tables"]]
    chosen = [t for t in turns if (t["as_of"] == as_of if as_of else _tables(t) != _tables(turns[-1]))]
    if not chosen:
        raise ValueError(f"no earlier refresh{f' for {as_of}' if as_of else ''} at {root}")
    show(spark, root, _tables(chosen[-1]), chosen[-1]["as_of"])


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The current version of one table, typed; None when never written."""
    versions = current_versions(spark, root)
    if table not in versions:
        return None
    return read_version(spark, root, table, versions[table][0])


def publish(spark: SparkSession, root: str, table: str, frame: DataFrame, inputs: str, source_bytes: int = 0) -> DataFrame:
    """Make ``frame`` the current version of a table and return its rows as written.

    ``inputs`` names what the rows were computed from: if the current version
    has the same inputs, it is kept and nothing is computed. Earlier versions
    stay, so whoever reads one at the moment isn't disturbed.
    """
    version, _ = latest_versions(spark, root).get(table, ("", 0))
    if version.rpartition("-")[0] != inputs:
        version = f"{inputs}-{uuid.uuid4().hex[:8]}"
        path = f"{root}/{table}/{VERSION_COL}={version}"
        with bounded_tasks(spark, source_bytes):
            frame.write.parquet(path)
        commit(spark, root, version, {table: spark.read.schema(frame.schema).parquet(path).count()})
    return spark.read.schema(frame.schema).parquet(f"{root}/{table}/{VERSION_COL}={version}")


def publish_buckets(spark: SparkSession, root: str, table: str, frame: DataFrame, inputs: str, key: str, order: list[str],
                    buckets: int, max_rows: int) -> DataFrame:
    """Like :func:`publish`, with the rows of each ``key`` together in one of ``buckets`` and in ``order`` there.

    Reading one key opens its bucket's files only, and grouping or windows by ``key`` need
    no shuffle. Files hold at most ``max_rows`` rows. The session's catalog gets an
    external table of the written files, since only tables carry their buckets.
    """
    inputs = f"{inputs}-{buckets}x{max_rows}"
    version, _ = latest_versions(spark, root).get(table, ("", 0))
    new = version.rpartition("-")[0] != inputs
    if new:
        version = f"{inputs}-{uuid.uuid4().hex[:8]}"
    name, path = f"{table}_{version.replace('-', '_')}", f"{root}/{table}/{VERSION_COL}={version}"
    if new:
        (frame.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*order).option("maxRecordsPerFile", max_rows)
         .option("path", path).saveAsTable(name))
        commit(spark, root, version, {table: spark.table(name).count()})
    elif not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({', '.join(order)}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current version of a table written by :func:`publish`."""
    versions = latest_versions(spark, root)
    if table not in versions:
        raise MissingTableError(table, root)
    return spark.read.parquet(f"{root}/{table}/{VERSION_COL}={versions[table][0]}")


def load_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All present tables of the snapshot; raises when a required one is missing."""
    versions = current_versions(spark, root)
    for table in REQUIRED_SNAPSHOT_TABLES:
        if table not in versions:
            raise MissingTableError(table, root)
    return {t: read_version(spark, root, t, versions[t][0])
            for t in (*REQUIRED_SNAPSHOT_TABLES, *OPTIONAL_SNAPSHOT_TABLES) if t in versions}


def snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot table: present, and rows read (0 when absent)."""
    tables = load_snapshot(spark, root)
    counts = {t: df.count() for t, df in tables.items()}
    rows = [(t, t in tables, counts.get(t, 0)) for t in SNAPSHOT_TABLES]
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count long")
