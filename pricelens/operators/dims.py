"""Dimension tables: category hierarchy, assortment classes, pricing algorithms, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import date_lit

# Assortment status → class letter; any other value (case or blanks
# included) leaves the product unclassified.
ASSORTMENT_CLASSES = {
    "Базовый": "A",
    "Дополнительный": "B",
    "ИнтернетФедеральный": "C",
    "ИнтернетРегиональный": "D",
}

CALENDAR_START = "2023-01-01"
CALENDAR_END = "2024-01-01"


def category_hierarchy(category_dim: DataFrame) -> DataFrame:
    """Department and deepest known name of every category node.

    Text is kept exactly; an empty string is a value, not a null.
    """
    return category_dim.select(
        F.col("guid").alias("category_id"),
        F.col("name_1").alias("department_name"),
        "name_2", "name_3", "name_4",
        F.coalesce("name_4", "name_3", "name_2", "name_1").alias("category_name"),
    )


def department_list(hierarchy: DataFrame) -> DataFrame:
    """Distinct department names, each with its number of hierarchy rows."""
    return (hierarchy.groupBy("department_name")
            .agg(F.count(F.lit(1)).alias("categories")))


def assortment_status(products: DataFrame) -> DataFrame:
    """Products with one of the four known statuses, mapped to A-D."""
    mapping = F.create_map(*[F.lit(x) for kv in ASSORTMENT_CLASSES.items() for x in kv])
    return (products.where(F.col("assortment_status").isin(*ASSORTMENT_CLASSES))
            .select("product_code", "product_id",
                    F.element_at(mapping, F.col("assortment_status")).alias("class_product")))


def status_values(status: DataFrame) -> DataFrame:
    """Assortment classes available for choice, ranked in ascending order."""
    counts = status.groupBy("class_product").agg(F.count(F.lit(1)).alias("products"))
    w = Window.orderBy("class_product")
    # A handful of classes: the global ordering runs on one tiny partition.
    return counts.select("class_product", F.row_number().over(w).cast("int").alias("rank"),
                         "products")


def algorithm_reprices(pricing_final: DataFrame, pricing_types: DataFrame) -> DataFrame:
    """Pricing decisions with their algorithm, dated to the day the price applies.

    A decision at any time on day D applies on D + 1. Repeated decisions stay
    repeated. The algorithm catalogue is a handful of rows and is broadcast.
    """
    types = F.broadcast(pricing_types.select(F.col("type_id").alias("algorithm_id"),
                                             F.col("type_name").alias("algorithm_name")))
    joined = pricing_final.join(types, F.col("algorithm") == F.col("algorithm_id"), "left")
    return joined.select(F.date_add(F.to_date("date"), 1).alias("current_price_date"),
                         "product_id", "algorithm_name",
                         F.col("algorithm_id").cast("bigint").alias("algorithm_id"))


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive with its weekday (Monday 0)."""
    days = spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date"))
    return days.select("date", F.weekday("date").cast("int").alias("week_day"))


def calendar_weekday(date_col, start: str = CALENDAR_START, end: str = CALENDAR_END):
    """Weekday of a date from the calendar, null outside its span.

    Same values as joining :func:`calendar`, without the join.
    """
    return F.when(date_col.between(date_lit(start), date_lit(end)),
                  F.weekday(date_col).cast("int"))


def sales_with_calendar(fact: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The fact with weekday and full category path of each row.

    The hierarchy is fixed in size and broadcast; the weekday is computed
    from the date directly.
    """
    h = F.broadcast(hierarchy.select("category_id", "department_name", "name_2", "name_3",
                                     "name_4", "category_name"))
    return (fact.join(h, "category_id", "left")
            .select("product_id", "date", "current_price_date", "product_code", "category_id",
                    "clean_count_sale", "fact_revenue_clean", "fact_profit_clean",
                    calendar_weekday(F.col("date")).alias("week_day"),
                    "department_name", "name_2", "name_3", "name_4", "category_name"))


def weekday_sales_profile(sales_calendar: DataFrame) -> DataFrame:
    """Cleaned sales, revenue and profit by department and weekday.

    Sums and daily means per (department, weekday) over products' days inside
    the calendar; the share of each weekday within its department shows the
    weekly pattern left after seasonal cleaning. A day that lies in several
    repricing windows counts once, as the window that holds most of it sees it.
    """
    measures = ["clean_count_sale", "fact_revenue_clean", "fact_profit_clean"]
    rows = (sales_calendar.where(F.col("week_day").isNotNull())
            .groupBy("department_name", "week_day", "product_id", "date")
            .agg(F.max(F.struct(*measures)).alias("day")).select("department_name", "week_day", "day.*"))
    per = rows.groupBy("department_name", "week_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("clean_count_sale").alias("clean_count_sale"),
        F.sum("fact_revenue_clean").alias("fact_revenue_clean"),
        F.sum("fact_profit_clean").alias("fact_profit_clean"),
        F.avg("clean_count_sale").alias("mean_clean_count_sale"))
    dept = Window.partitionBy("department_name")
    return per.withColumn("sales_share",
                          F.try_divide(F.col("clean_count_sale"), F.sum("clean_count_sale").over(dept)))
