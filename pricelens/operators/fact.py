"""The daily fact around each repricing, cleaned of weekly seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import literal_rows
from .windows import MEASURES, REPRICE_ATTRIBUTES

# Placeholder for a missing measure before dividing by the seasonal factor.
MISSING_MEASURE = 0.01

FACT_COLUMNS = (["product_id", "date", "current_price_date", *REPRICE_ATTRIBUTES, *MEASURES,
                 "category_id", "product_code", "name",
                 "clean_count_sale", "fact_revenue_clean", "fact_profit_clean"])


def seasonality_factors(seasonality: DataFrame) -> DataFrame:
    """One factor per (category, ISO week).

    The table is fixed in size (categories × 53 weeks) whatever the volume of
    sales, so it is broadcast to the fact instead of shuffling the fact.
    """
    return F.broadcast(seasonality.dropDuplicates(["category_id", "week_number"])
                       .select("category_id", "week_number", "week_seasonal_factor"))


def sales_and_coeffs(daily: DataFrame, products: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Attach product attributes and divide measures by the seasonal factor.

    The factor is the category's value for the ISO-8601 week of the sale day
    (2023-01-01 is week 52), or 1 when the category is null, the week is
    missing or its factor is null.
    """
    prod = products.select("product_id", "category_id", "product_code", "name")
    fact = daily.join(prod, "product_id", "left")
    fact = fact.withColumn("week_number", F.weekofyear("date"))
    fact = fact.join(seasonality_factors(seasonality), ["category_id", "week_number"], "left")
    factor = F.coalesce(F.col("week_seasonal_factor"), F.lit(1.0))
    miss = F.lit(MISSING_MEASURE)
    profit = F.col("sum_sale_clean") - F.col("cost_price_clean")
    return fact.select(
        *[c for c in FACT_COLUMNS if c not in ("clean_count_sale", "fact_revenue_clean",
                                               "fact_profit_clean")],
        (F.coalesce("count_sale", miss) / factor).alias("clean_count_sale"),
        (F.coalesce("sum_sale_clean", miss) / factor).alias("fact_revenue_clean"),
        (F.coalesce(profit, miss) / factor).alias("fact_profit_clean"),
    )


def seasonality_gaps(fact: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Why fact rows fell back to a factor of 1, one row per reason (all four)."""
    seas = seasonality.dropDuplicates(["category_id", "week_number"])
    cats = F.broadcast(seas.select("category_id").distinct().withColumn("has_cat", F.lit(True)))
    weeks = F.broadcast(seas.select("category_id", "week_number", "week_seasonal_factor")
                        .withColumn("has_week", F.lit(True)))
    f = (fact.select("category_id", F.weekofyear("date").alias("week_number"))
         .join(cats, "category_id", "left")
         .join(weeks, ["category_id", "week_number"], "left"))
    reason = (F.when(F.col("category_id").isNull(), F.lit("no_category"))
              .when(F.col("has_cat").isNull(), F.lit("category_without_factors"))
              .when(F.col("has_week").isNull(), F.lit("week_missing"))
              .when(F.col("week_seasonal_factor").isNull(), F.lit("null_factor")))
    counts = (f.select(reason.alias("reason"), "category_id").where(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("fact_rows"),
                                     F.countDistinct("category_id").alias("categories")))
    spark = fact.sparkSession
    names = literal_rows(spark, [("no_category", 1), ("category_without_factors", 2),
                                 ("week_missing", 3), ("null_factor", 4)], ["reason", "o"])
    return (F.broadcast(names).join(counts, "reason", "left")
            .select("reason", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                    F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"), "o")
            .orderBy("o").drop("o"))


def rows_and_files(fact: DataFrame) -> DataFrame:
    """Per product its rows and the data files that hold them, beside the number of all files."""
    parts = fact.groupBy("product_id", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    total = parts.agg(F.count_distinct("file").alias("total_files"))
    return parts.groupBy("product_id").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("file_count")).crossJoin(F.broadcast(total))
