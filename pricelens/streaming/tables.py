"""Partitioned Parquet tables updated in place, one micro-batch at a time.

Plain Parquet has no MERGE, so a batch rewrites only the partitions it
touches:

1. the new content of those partitions is computed and written to a staging
   folder named after the batch and step;
2. the staging copy replaces the touched partitions with a dynamic partition
   overwrite.

A step is recorded in the table set's log once its staging copy is
complete. When Structured Streaming replays a batch after a failure, steps
already staged are not recomputed, so a partition overwrite interrupted half
way is simply repeated from the same staging copy. Every rewritten
partition also receives one marker row, so a partition whose last row was
removed is still overwritten (readers drop markers).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

MARKER = "_marker"


class StepLog:
    """Append-only record of completed (batch, step) stages of one table set.

    The steps of the batch in progress are read once when the batch begins.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_log"
        self._batch: int | None = None
        self._steps: set[str] = set()

    def begin(self, batch_id: int) -> None:
        try:
            log = self.spark.read.schema("batch_id long, step string").parquet(self.path)
            rows = log.where(F.col("batch_id") == batch_id).select("step").collect()
        except AnalysisException:
            rows = []
        self._batch, self._steps = batch_id, {r["step"] for r in rows}

    def last_compaction(self) -> tuple[int, set[str]]:
        """Id and completed steps of the latest compaction; 0 before the first. Their ids count down."""
        try:
            log = self.spark.read.schema("batch_id long, step string").parquet(self.path)
            rows = log.where("batch_id < 0").collect()
        except AnalysisException:
            rows = []
        last = min((r["batch_id"] for r in rows), default=0)
        return last, {r["step"] for r in rows if r["batch_id"] == last}

    def steps(self) -> set[tuple[int, str]]:
        """All completed (batch, step) stages."""
        try:
            return {(r["batch_id"], r["step"]) for r in
                    self.spark.read.schema("batch_id long, step string").parquet(self.path).distinct().collect()}
        except AnalysisException:
            return set()

    def done(self, batch_id: int, step: str) -> bool:
        if self._batch != batch_id:
            self.begin(batch_id)
        return step in self._steps

    def record(self, batch_id: int, step: str) -> None:
        (self.spark.createDataFrame([(int(batch_id), step)], "batch_id long, step string")
         .coalesce(1).write.mode("append").parquet(self.path))
        if self._batch == batch_id:
            self._steps.add(step)


class PartitionedTable:
    """A Parquet table partitioned by integer columns, rewritten per partition."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: T.StructType,
                 partition_cols: list[str]):
        self.spark = spark
        self.root = root
        self.name = name
        self.path = f"{root}/{name}"
        self.schema = schema
        self.partition_cols = partition_cols
        fields = list(schema.fields) + [T.StructField(MARKER, T.BooleanType())]
        fields += [T.StructField(c, T.IntegerType()) for c in partition_cols]
        self.stored_schema = T.StructType(fields)

    def _stored(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.stored_schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.stored_schema)

    def read(self) -> DataFrame:
        """Current rows (markers dropped), with the partition columns."""
        return self._stored().where(~F.col(MARKER)).drop(MARKER)

    def read_partitions(self, parts: DataFrame) -> DataFrame:
        """Rows of the given partitions only; ``parts`` is small and is broadcast."""
        return self.read().join(F.broadcast(parts), self.partition_cols, "left_semi")

    def rows(self) -> DataFrame:
        """Current rows without the storage columns."""
        return self.read().select(*[f.name for f in self.schema.fields])

    def load(self, rows: DataFrame) -> None:
        """Write the first rows of the table (carrying the partition columns), without a staging copy.

        A load that was stopped is repeated; partitions that only the stopped one wrote are emptied.
        """
        left = self._stored().select(*self.partition_cols).distinct().collect()
        data = rows.select(*[f.name for f in self.schema.fields], F.lit(False).alias(MARKER), *self.partition_cols)
        if left:
            data = data.unionByName(self.spark.createDataFrame(left, self.stored_schema[-len(self.partition_cols):])
                                    .withColumn(MARKER, F.lit(True)), allowMissingColumns=True)
        (data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(*self.partition_cols).parquet(self.path))

    def replace_partitions(self, batch_id: int, step_log: StepLog, parts: DataFrame,
                           compute: Callable[[], DataFrame]) -> None:
        """Replace the rows of ``parts`` with ``compute()`` (which carries the partition columns).

        ``compute`` must return rows of those partitions only.
        """
        step = f"{self.name}"
        staging = f"{self.root}/_staging/{self.name}/batch={batch_id}"
        if not step_log.done(batch_id, step):
            data = compute().select(*[f.name for f in self.schema.fields], *self.partition_cols)
            data = data.withColumn(MARKER, F.lit(False))
            markers = parts.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                                   *self.partition_cols).withColumn(MARKER, F.lit(True))
            (data.unionByName(markers).select(*[f.name for f in self.stored_schema.fields])
             .write.mode("overwrite").parquet(staging))
            step_log.record(batch_id, step)
        staged = self.spark.read.schema(self.stored_schema).parquet(staging)
        (staged.hint("rebalance", *self.partition_cols).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_cols).parquet(self.path))


    def append(self, batch_id: int, step_log: StepLog, rows: DataFrame) -> None:
        """Add rows (carrying the partition columns) without rewriting anything.

        For tables read back with a latest-version rule, a repeated append
        after a failure only adds exact copies, which that rule collapses.
        """
        step = f"{self.name}"
        if step_log.done(batch_id, step):
            return
        (rows.select(*[f.name for f in self.schema.fields], *self.partition_cols)
         .withColumn(MARKER, F.lit(False)).select(*[f.name for f in self.stored_schema.fields])
         .hint("rebalance", *self.partition_cols).write.mode("append").partitionBy(*self.partition_cols).parquet(self.path))
        step_log.record(batch_id, step)


def hash_bucket(cols: list[str | Column], buckets: int) -> Column:
    """Stable bucket number of a key, 0 .. buckets - 1."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def stage_once(spark: SparkSession, root: str, step_log: StepLog, batch_id: int, step: str,
               schema: T.StructType, compute: Callable[[], DataFrame]) -> DataFrame:
    """Write ``compute()`` once per batch and step; on a replay read the earlier copy."""
    path = f"{root}/_staging/{step}/batch={batch_id}"
    if not step_log.done(batch_id, step):
        compute().select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(path)
        step_log.record(batch_id, step)
    return spark.read.schema(schema).parquet(path)
