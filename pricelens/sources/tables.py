"""Reading the source tables.

Sources are read with declared schemas from Parquet (one file or folder per
table), CSV, or a JDBC database. Readers return lazy DataFrames: filters and
column choices made later reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .schemas import SOURCES


class MissingTableError(ValueError):
    """A required table is absent from the location read."""

    def __init__(self, table: str, location: str):
        super().__init__(f"required table '{table}' not found under {location}")
        self.table = table
        self.location = location


def _table_path(base_dir: str, name: str) -> str:
    base = base_dir.rstrip("/")
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one source table with its declared schema.

    Parquet columns are matched by name; the declared types are enforced by a
    cast so a file written with a compatible physical type (e.g. INT for a
    BIGINT key) still yields the declared type.
    """
    schema = schema or SOURCES[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(_table_path(base_dir, name))
    elif fmt == "csv":
        # Blanks are data here (a buyer kind with a leading blank is not the
        # same kind), so surrounding whitespace is kept as written.
        df = (spark.read.schema(schema).option("header", True).option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(f"{base_dir.rstrip('/')}/{name}.csv"))
    else:
        raise ValueError(f"unsupported format {fmt}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_table(spark: SparkSession, url: str, query: str, schema: T.StructType,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: object = None,
                    upper_bound: object = None, num_partitions: int | None = None) -> DataFrame:
    """Pull one table from the source database over JDBC.

    The large sales register should be read in parallel: pass a numeric or
    date ``partition_column`` with bounds and ``num_partitions`` so each task
    reads one slice. The result is cast to the declared schema.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("dbtable", f"({query}) AS src")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    else:
        reader = reader.option("query", query)
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The eight source tables of one extract, as lazy DataFrames."""

    sales_register: DataFrame
    price_change_coefficients: DataFrame
    products: DataFrame
    counterparty: DataFrame
    category_dim: DataFrame
    weekly_seasonality: DataFrame
    pricing_final: DataFrame
    pricing_types: DataFrame


def load_sources(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> Sources:
    """Load every source table under ``base_dir`` with its declared schema.

    Raises :class:`MissingTableError` naming the first absent table (Spark
    checks that a path exists when the DataFrame is defined, on any store).
    """
    tables = {}
    for name in SOURCES:
        try:
            tables[name] = read_table(spark, base_dir, name, fmt=fmt)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err.getCondition() or "") or "Path does not exist" in str(err):
                raise MissingTableError(name, base_dir) from err
            raise
    return Sources(**tables)
