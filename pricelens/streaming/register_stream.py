"""Incremental maintenance from the arriving register stream.

Register lines arrive in any order and split: exact repeats, re-posted
versions of a document line (later ``recorded_at``) and late lines for past
days. Each micro-batch is applied to up to four tables:

* ``register``: every version that was current when it arrived, appended to
  the partition of its key's hash bucket and read back latest-per-key
  (merge on read). A batch looks up its keys' stored versions by reading only
  their buckets and only five columns, and never rewrites this table;
* ``lines``: qualifying, normalised current lines, partitioned by week of
  sale and a product bucket;
* ``daily``: per (product, day) line counts and sums (with the midnight-only
  part kept apart for the window edge), same partitioning;
* ``fact``: the daily fact around each repricing, same partitioning.

The last three are rewritten only in the partitions whose product-days the
batch changes. A batch first fixes its *plan* — the versions that win and
the versions they replace — before any table changes; every later step is a
pure function of the plan and of tables this batch has already updated, so
replaying a batch after a failure gives the same tables.

The first batch, often years of sales, finds no tables to merge with. Each table is
then written once, from the one before it, and a replay writes them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators import fact as fact_ops
from ..operators import register as reg
from ..operators import windows
from ..operators.register import LINE_KEY, SaleRules
from ..session import STATE_VERSION, input_files, path_key, shared_dir
from ..sources import schemas
from ..sources.snapshot import bounded_tasks
from ..sources.tables import Sources, load_sources
from .tables import PartitionedTable, StepLog, hash_bucket, stage_once

# Partition grain. A batch rewrites the partitions holding the keys and
# product-days it touches, so finer partitions mean less rewritten per batch
# but more files; raise the bucket counts with the data volume.
REGISTER_BUCKETS = 64
PRODUCT_BUCKETS = 16
DAYS_PER_PARTITION = 7

LEVELS = ("register", "daily", "fact")

# Step of the log that ends a pipeline's first batch.
LOADED = "loaded"
# Parts of a register bucket that are sorted apart when the register is first written.
BUCKET_SLICES = 32

LINES_SCHEMA = T.StructType([
    T.StructField("recorder_id", T.StringType()), T.StructField("line_number", T.IntegerType()),
    T.StructField("product_id", T.StringType()), T.StructField("period", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in windows.MEASURES],
])

DAILY_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("midnight_lines", T.LongType()),
    *[T.StructField(m, T.DoubleType()) for m in windows.MEASURES],
    *[T.StructField(f"midnight_{m}", T.DoubleType()) for m in windows.MEASURES],
])

PLAN_SCHEMA = T.StructType([
    T.StructField("recorder_id", T.StringType()), T.StructField("line_number", T.IntegerType()),
    T.StructField("role", T.StringType()),
    *[f for f in schemas.SALES_REGISTER.fields if f.name not in LINE_KEY],
])


@dataclass
class RegisterPipeline:
    """The tables kept up to date from the register stream, under one root folder."""

    spark: SparkSession
    root: str
    sources: Sources
    level: str = "fact"
    rules: SaleRules = SaleRules()
    register_buckets: int = REGISTER_BUCKETS
    product_buckets: int = PRODUCT_BUCKETS
    days_per_partition: int = DAYS_PER_PARTITION

    def _day_parts(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        """Adds the partition of a (product, day): day range and product bucket."""
        return (df.withColumn("part_day", F.floor(F.unix_date(F.col(date_col)) / self.days_per_partition)
                              .cast("int"))
                .withColumn("part_bucket", hash_bucket(["product_id"], self.product_buckets)))

    def current_register(self) -> DataFrame:
        """The current version of every line received so far."""
        if {step for _, step in self.log.steps()} == {LOADED}:
            return self.register.rows()     # one version of each line so far
        return reg.current_lines(self.register.rows())

    def compact_register(self) -> None:
        """Rewrite every register bucket to its current versions only.

        Maintenance run between stream runs. It is staged and logged like a
        batch. One that was interrupted while it replaced buckets is completed
        first, before this or any later batch changes the register.
        """
        self._complete_compaction()
        self._compact(self.log.last_compaction()[0] - 1)

    def _complete_compaction(self) -> None:
        last, steps = self.log.last_compaction()
        if self.register.name in steps and "compacted" not in steps:
            self._compact(last)

    def _compact(self, step_id: int) -> None:
        self.log.begin(step_id)
        parts = self.register.read().select("part_bucket").distinct()
        self.register.replace_partitions(
            step_id, self.log, parts,
            lambda: reg.current_lines(self.register.read().drop("part_bucket"))
            .withColumn("part_bucket", hash_bucket(LINE_KEY, self.register_buckets)))
        self.log.record(step_id, "compacted")

    def __post_init__(self):
        self.log = StepLog(self.spark, self.root)
        self.register = PartitionedTable(self.spark, self.root, "register", schemas.SALES_REGISTER,
                                         ["part_bucket"])
        self.lines = PartitionedTable(self.spark, self.root, "lines", LINES_SCHEMA,
                                      ["part_day", "part_bucket"])
        self.daily = PartitionedTable(self.spark, self.root, "daily", DAILY_SCHEMA,
                                      ["part_day", "part_bucket"])
        self.fact = PartitionedTable(self.spark, self.root, "fact", schemas.SALES_AND_COEFFS,
                                     ["part_day", "part_bucket"])

    # ---- one micro-batch ------------------------------------------------------

    def _load(self, batch: DataFrame) -> None:
        """Write all tables from the first batch."""
        place = ("part_bucket", "slice")
        placed = (batch.select(*schemas.SALES_REGISTER.fieldNames(), hash_bucket(LINE_KEY, self.register_buckets).alias(place[0]),
                               F.pmod(F.hash(*LINE_KEY), F.lit(BUCKET_SLICES)).alias(place[1])))
        self.register.load(reg.current_lines(placed.repartition(*place), place))
        if self.level == "register":
            return

        def load(table: PartitionedTable, rows: DataFrame) -> None:
            table.load(self._day_parts(rows).hint("rebalance", *table.partition_cols))

        current = self.register.rows().where(self.rules.qualifies())
        lines = reg.normalize_lines(current, self.sources.counterparty, self.rules)
        load(self.lines, lines.withColumn("date", F.to_date("period")))
        load(self.daily, windows.daily_line_totals(self.lines.rows()))
        if self.level == "fact":
            daily = windows.daily_reprice_from_totals(
                self.daily.rows(), windows.reprice_events(self.sources.price_change_coefficients))
            load(self.fact, fact_ops.sales_and_coeffs(daily, self.sources.products, self.sources.weekly_seasonality))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        self._complete_compaction()
        self.log.begin(batch_id)
        if self.log.done(batch_id, LOADED):
            return
        if not self.log.steps():
            self._load(batch)
            self.log.record(batch_id, LOADED)
            return
        bucket = hash_bucket(LINE_KEY, self.register_buckets)

        def plan() -> DataFrame:
            incoming = reg.current_lines(batch.select(*schemas.SALES_REGISTER.fieldNames()))
            touched = incoming.select(bucket.alias("part_bucket")).distinct()
            stored = reg.current_lines(
                self.register.read_partitions(touched)
                .select(*LINE_KEY, "recorded_at", "product_id", "period")
                .join(incoming.select(*LINE_KEY), LINE_KEY, "left_semi"))
            # Only versions newer than the stored one change anything; a stale
            # or repeated version is dropped here.
            joined = incoming.alias("i").join(stored.alias("s"), LINE_KEY, "left")
            changed = joined.where(F.col("s.recorded_at").isNull()
                                   | (F.col("i.recorded_at") > F.col("s.recorded_at")))
            winners = changed.select(*LINE_KEY, *[F.col(f"i.{c}").alias(c) for c in incoming.columns
                                                   if c not in LINE_KEY])
            previous = changed.where(F.col("s.recorded_at").isNotNull()).select(
                *LINE_KEY, *[(F.col(f"s.{f.name}") if f.name in ("recorded_at", "product_id", "period")
                              else F.lit(None).cast(f.dataType)).alias(f.name)
                             for f in schemas.SALES_REGISTER.fields if f.name not in LINE_KEY])
            return (previous.withColumn("role", F.lit("previous"))
                    .unionByName(winners.withColumn("role", F.lit("winner"))))

        fixed = stage_once(spark, self.root, self.log, batch_id, "plan", PLAN_SCHEMA, plan)
        previous = fixed.where(F.col("role") == "previous").drop("role")
        winners = fixed.where(F.col("role") == "winner").drop("role")
        keys = winners.select(*LINE_KEY)

        self.register.append(batch_id, self.log, winners.withColumn("part_bucket", bucket))
        if self.level == "register":
            return

        # Product-days whose totals may change: where a touched line was and is.
        touched_days = (previous.unionByName(winners)
                        .select("product_id", F.to_date("period").alias("date")).distinct())
        days = self._day_parts(touched_days)
        parts = days.select("part_day", "part_bucket").distinct()

        def new_lines() -> DataFrame:
            kept = self.lines.read_partitions(parts).join(keys, LINE_KEY, "left_anti")
            fresh = reg.normalize_lines(winners.where(self.rules.qualifies()),
                                        self.sources.counterparty, self.rules)
            return kept.unionByName(self._day_parts(fresh.withColumn("date", F.to_date("period"))).drop("date"))

        self.lines.replace_partitions(batch_id, self.log, parts, new_lines)

        def new_daily() -> DataFrame:
            kept = self.daily.read_partitions(parts).join(touched_days, ["product_id", "date"], "left_anti")
            current = (self.lines.read_partitions(parts).withColumn("date", F.to_date("period"))
                       .join(touched_days, ["product_id", "date"], "left_semi").drop("date"))
            totals = windows.daily_line_totals(current)
            return kept.unionByName(self._day_parts(totals))

        self.daily.replace_partitions(batch_id, self.log, parts, new_daily)
        if self.level == "daily":
            return

        def new_fact() -> DataFrame:
            kept = self.fact.read_partitions(parts).join(touched_days, ["product_id", "date"], "left_anti")
            totals = self.daily.read_partitions(parts).join(touched_days, ["product_id", "date"], "left_semi")
            reprices = windows.reprice_events(self.sources.price_change_coefficients).join(
                touched_days.select("product_id").distinct(), "product_id", "left_semi")
            daily = windows.daily_reprice_from_totals(totals, reprices)
            rows = fact_ops.sales_and_coeffs(daily, self.sources.products, self.sources.weekly_seasonality)
            return kept.unionByName(self._day_parts(rows))

        self.fact.replace_partitions(batch_id, self.log, parts, new_fact)

    # ---- running the stream --------------------------------------------------

    def start(self, source: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream over ``source``: a register file, or a folder to which files are added."""
        reader = self.spark.readStream.schema(schemas.SALES_REGISTER)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        stream = reader.parquet(_as_pattern(source))
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", f"{self.root}/_checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def run(self, source: str, file_glob: str | None = None,
            max_files_per_trigger: int | None = None) -> None:
        """Process everything that has arrived, then stop.

        Files only ever arrive: one that changed after it was processed is an error.
        """
        arrived = self._check_arrivals(source)
        with bounded_tasks(self.spark, sum(size for _, size, _ in input_files(self.spark, source))):
            self.start(source, file_glob, max_files_per_trigger).awaitTermination()
        # Only now: files of a failed run may still be replaced.
        arrived.write.mode("append").parquet(f"{self.root}/_arrivals")

    def _check_arrivals(self, source: str) -> DataFrame:
        """The files that no earlier run has processed, as they are now."""
        path, schema = f"{self.root}/_arrivals", "path string, length long, modificationTime timestamp"
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
                 .select("path", "length", "modificationTime"))
        try:
            known = self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            known = self.spark.createDataFrame([], schema)
        old = known.select("path", F.col("length").alias("old_length"), F.col("modificationTime").alias("old_time"))
        both = files.join(old, "path", "left")
        changed = both.where("length != old_length OR modificationTime != old_time").first()
        if changed:
            raise ValueError(f"{changed['path']} changed after it was processed; add new versions of lines as new files")
        new = f"{self.root}/_staging/arrivals"
        files.join(old, "path", "left_anti").coalesce(1).write.mode("overwrite").parquet(new)
        return self.spark.read.schema(schema).parquet(new)


def _as_pattern(path: str) -> str:
    """A pattern that matches just this path.

    Spark takes a plain path for a folder and fails on a single file; what a
    pattern matches may be either.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


LINES_PER_REGISTER_BUCKET = 2_000_000
PRODUCTS_PER_PRODUCT_BUCKET = 20_000
MAX_REGISTER_BUCKETS = 65_536
MAX_PRODUCT_BUCKETS = 1_024


def open_pipeline(spark: SparkSession, root: str, sources: Sources, level: str = "fact",
                  rules: SaleRules = SaleRules()) -> RegisterPipeline:
    """A pipeline whose partition grain is fixed at its first run.

    The first run sizes the buckets from the data (about two million register
    lines per key bucket, twenty thousand products per product bucket) and
    stores the choice beside the tables; later runs reuse it, since changing
    a bucket count would move keys between buckets.
    """
    path = f"{root}/_grain"
    schema = "register_buckets int, product_buckets int, days_per_partition int"
    try:
        row = spark.read.schema(schema).parquet(path).first()
    except AnalysisException:
        row = None
    if row is None:
        lines = sources.sales_register.count()
        products = sources.products.count()
        grain = (max(1, min(MAX_REGISTER_BUCKETS, lines // LINES_PER_REGISTER_BUCKET)),
                 max(1, min(MAX_PRODUCT_BUCKETS, products // PRODUCTS_PER_PRODUCT_BUCKET)),
                 DAYS_PER_PARTITION)
        spark.createDataFrame([grain], schema).coalesce(1).write.mode("overwrite").parquet(path)
    else:
        grain = (row["register_buckets"], row["product_buckets"], row["days_per_partition"])
    return RegisterPipeline(spark, root, sources, level, rules, *grain)


def pipeline_root(spark: SparkSession, data_dir: str, level: str, rules: SaleRules) -> str:
    """Default home of a pipeline's tables and checkpoint under the shared folder."""
    return shared_dir(spark, "pricelens", "stream", level,
                      path_key(data_dir.rstrip("/"), rules, STATE_VERSION))


def register_current_version(spark: SparkSession, data_dir: str, root: str | None = None,
                             rules: SaleRules = SaleRules()) -> DataFrame:
    """Current register maintained from the stream of register files in ``data_dir``."""
    root = root or pipeline_root(spark, data_dir, "register", rules)
    pipe = open_pipeline(spark, root, load_sources(spark, data_dir), "register", rules)
    pipe.run(f"{data_dir}/sales_register.parquet")
    return pipe.current_register()


def daily_sales_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                       rules: SaleRules = SaleRules()) -> DataFrame:
    """Daily qualifying sales per product, maintained from the register stream."""
    root = root or pipeline_root(spark, data_dir, "daily", rules)
    pipe = open_pipeline(spark, root, load_sources(spark, data_dir), "daily", rules)
    pipe.run(f"{data_dir}/sales_register.parquet")
    return pipe.daily.rows().select("product_id", "date", "lines", *windows.MEASURES)


def fact_incremental_upsert(spark: SparkSession, data_dir: str, root: str | None = None,
                            rules: SaleRules = SaleRules()) -> DataFrame:
    """The daily repricing fact, maintained from the register stream."""
    root = root or pipeline_root(spark, data_dir, "fact", rules)
    pipe = open_pipeline(spark, root, load_sources(spark, data_dir), "fact", rules)
    pipe.run(f"{data_dir}/sales_register.parquet")
    return pipe.fact.rows()
