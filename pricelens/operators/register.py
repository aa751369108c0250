"""The sales register: current line versions, qualifying sales, normalisation.

The register is the largest input. Lines are re-sent (exact copies) and
re-posted (same document line, later ``recorded_at``, new amounts); only the
latest version of each (recorder_id, line_number) is valid.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import literal_rows, ts_ntz

LINE_KEY = ["recorder_id", "line_number"]

# Document kind of a sales invoice, the only kind that counts as a sale.
SALES_INVOICE_TYPE = "DocumentRef.РасходнаяНакладная"
# Buyer kinds normalised to one unit per line ("company", "private person");
# matched exactly, case and blanks included.
LEGAL_BUYER_KINDS = ("Организация", "ЧастноеЛицо")
# The retailer's own company: internal movements, never a sale.
OWN_COMPANY_ID = "5d1c9e42-00b1-4fff-8000-0000000000fe"
# Discounts are stored with VAT; dividing by 1.2 removes the 20 % VAT.
VAT_FACTOR = 1.2
SALES_START = "2023-01-01"
DEFAULT_AS_OF = "2024-02-01"


@dataclass(frozen=True)
class SaleRules:
    """Which register lines count as sales."""

    as_of: str | dt.date = DEFAULT_AS_OF
    start: str | dt.date = SALES_START
    own_company_id: str = OWN_COMPANY_ID
    document_type: str = SALES_INVOICE_TYPE
    legal_kinds: tuple[str, ...] = LEGAL_BUYER_KINDS

    def period_in_range(self) -> Column:
        return F.col("period").between(ts_ntz(self.start), ts_ntz(self.as_of))

    def qualifies(self) -> Column:
        """All rules at once; each part is a plain predicate Parquet can use."""
        return (self.period_in_range()
                & (F.col("quantity") > 0)
                & F.col("counterparty_id").isNotNull()
                & (F.col("counterparty_id") != F.lit(self.own_company_id))
                & (F.col("recorder_type") == F.lit(self.document_type)))

    def exclusion_reason(self) -> Column:
        """The first rule a line fails, or null when it qualifies."""
        return (F.when(~self.period_in_range(), F.lit("period_out_of_range"))
                .when(~(F.col("quantity") > 0), F.lit("quantity_not_positive"))
                .when(F.col("counterparty_id").isNull(), F.lit("no_counterparty"))
                .when(F.col("counterparty_id") == F.lit(self.own_company_id), F.lit("own_company"))
                .when(F.col("recorder_type") != F.lit(self.document_type),
                      F.lit("other_document_type")))


def current_lines(register: DataFrame, placed_by: tuple[str, ...] = ()) -> DataFrame:
    """Latest version of every register line, exact repeats collapsed.

    One shuffle by the line key, then the newest ``recorded_at`` per key is
    kept: the version that no other precedes. Ranking versions instead would
    make Spark sort all of a task's input before the shuffle as well, to drop a
    few of them early. Rows equal in key and ``recorded_at`` are copies, so which
    copy is kept does not matter. A key holds a handful of versions. Rows that
    are already dealt out by ``placed_by``, columns that follow from the line
    key, stay where they are.
    """
    w = Window.partitionBy(*placed_by, *LINE_KEY).orderBy(F.col("recorded_at").desc())
    return (register.withColumn("_superseded", F.lag(F.lit(True)).over(w))
            .where(F.col("_superseded").isNull()).drop("_superseded"))


def qualifying_lines(register: DataFrame, rules: SaleRules = SaleRules()) -> DataFrame:
    """Current register lines that count as sales.

    The rules read the chosen version's columns, so they apply after the
    version pick: filtering first could keep an out-of-date version of a
    line whose latest version no longer qualifies. Each version is judged before
    the pick, though, so that those which don't count compete without their contents.
    """
    counts = F.coalesce(rules.qualifies(), F.lit(False))
    contents = [F.when(counts, F.col(c)).alias(c) for c in register.columns if c not in (*LINE_KEY, "recorded_at")]
    judged = register.select(*LINE_KEY, "recorded_at", *contents, counts.alias("_counts"))
    return current_lines(judged).where("_counts").select(*register.columns)


def normalize_lines(lines: DataFrame, counterparty: DataFrame,
                    rules: SaleRules = SaleRules()) -> DataFrame:
    """Per-line quantity and money, normalised for company and private buyers.

    Legal buyers count as one unit per line and their money is divided by the
    quantity. ``net = sale - vat + discount / 1.2``. A null discount or cost
    leaves the matching measure null.
    """
    kinds = counterparty.select("counterparty_id", "kind")
    joined = lines.join(kinds, "counterparty_id", "left")
    legal = F.coalesce(F.col("kind").isin(*rules.legal_kinds), F.lit(False))
    qty = F.col("quantity")
    net = F.col("sale") - F.col("vat") + F.col("discount") / F.lit(VAT_FACTOR)

    def per_unit(x: Column) -> Column:
        return F.when(legal, F.try_divide(x, qty)).otherwise(x)

    return joined.select(
        "recorder_id", "line_number", "product_id", "period",
        F.when(legal, F.lit(1.0)).otherwise(qty).alias("count_sale"),
        per_unit(F.col("sale")).alias("sum_sale"),
        per_unit(net).alias("sum_sale_clean"),
        per_unit(F.col("cost_ex_vat")).alias("cost_price_clean"),
    )


def sales_normalized(register: DataFrame, counterparty: DataFrame,
                     rules: SaleRules = SaleRules()) -> DataFrame:
    """Qualifying current lines with normalised measures, one row per line."""
    return normalize_lines(qualifying_lines(register, rules), counterparty, rules)


def register_exclusions(register: DataFrame, rules: SaleRules = SaleRules()) -> DataFrame:
    """Every current line the sales fact leaves out, with the first failing rule.

    Qualifying lines plus these lines are exactly the current lines.
    """
    cur = current_lines(register)
    return (cur.select("recorder_id", "line_number", "period", "product_id",
                       rules.exclusion_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


LATENESS_BUCKETS = [("negative", 0), ("hour", 1), ("day", 2), ("week", 3), ("later", 4)]


def register_lateness(register: DataFrame) -> DataFrame:
    """How long after their business time current lines are written.

    Buckets: negative delay, up to an hour, a day, a week, later. All five
    appear; share is relative to all current lines.
    """
    cur = current_lines(register).select("period", "recorded_at")
    # Both times are local and zone-less: subtracting them gives a day-time
    # interval that does not depend on the session time zone (no
    # daylight-saving shifts), compared with interval bounds.
    delay = F.col("recorded_at") - F.col("period")
    bucket = (F.when(delay < F.expr("INTERVAL '0' SECOND"), 0)
              .when(delay <= F.expr("INTERVAL '1' HOUR"), 1)
              .when(delay <= F.expr("INTERVAL '1' DAY"), 2)
              .when(delay <= F.expr("INTERVAL '7' DAY"), 3)
              .otherwise(4))
    counts = cur.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("lines"))
    spark = register.sparkSession
    names = literal_rows(spark, LATENESS_BUCKETS, ["bucket", "b"])
    total = counts.agg(F.sum("lines").alias("total"))
    return (F.broadcast(names).join(counts, "b", "left").crossJoin(F.broadcast(total))
            .select("bucket",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.try_divide(F.coalesce("lines", F.lit(0)).cast("double"),
                                 F.col("total").cast("double")).alias("share"),
                    "b")
            .orderBy("b").drop("b"))


def duplicate_source_rows(register: DataFrame, reprices: DataFrame,
                          decisions: DataFrame) -> DataFrame:
    """Repeated rows and superseded line versions in the raw sources.

    ``distinct_rows`` treats null as equal to null and NaN as equal to NaN,
    as Spark's grouping does. For the register, rows equal in line key and
    ``recorded_at`` are copies, so superseded versions are the distinct
    (line, recorded_at) pairs beyond one per line.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        total = df.agg(F.count(F.lit(1)).alias("rows"))
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        return total.crossJoin(distinct).select(F.lit(name).alias("table_name"),
                                                "rows", "distinct_rows")

    versions = register.select(*LINE_KEY, "recorded_at").distinct()
    superseded = (versions.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.sum(F.col("n") - 1).alias("superseded")))
    reg = counts(register, "sales_register").crossJoin(superseded)
    rep = counts(reprices, "price_change_coefficients").withColumn("superseded", F.lit(None).cast("bigint"))
    dec = counts(decisions, "pricing_final").withColumn("superseded", F.lit(None).cast("bigint"))
    return reg.unionByName(rep).unionByName(dec).select(
        "table_name", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        F.col("superseded").cast("bigint"))
