"""Weekly seasonal factors derived from the sales themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import date_lit
from .register import SaleRules


def seasonality_factors(lines: DataFrame, products: DataFrame, rules: SaleRules = SaleRules()) -> DataFrame:
    """Per category and ISO week: units sold per day of that week, relative to all days.

    ``lines`` are normalised sale lines. Days run from the start of the analysed
    period to the day before the report date, with or without sales; equal week
    numbers of different years are pooled. Weeks without sales have no row.
    Lines are summed per product and week before they meet the catalogue, so
    the best-selling product joins with 53 rows.
    """
    span = lines.sparkSession.range(1).select(F.explode(F.sequence(
        date_lit(rules.start), F.date_sub(date_lit(rules.as_of), 1))).alias("day"))
    days = span.groupBy(F.weekofyear("day").alias("week_number")).agg(F.count(F.lit(1)).alias("week_days"))
    all_days = F.datediff(date_lit(rules.as_of), date_lit(rules.start))

    weekly = (lines.where(F.to_date("period") < date_lit(rules.as_of))
              .groupBy("product_id", F.weekofyear("period").alias("week_number"))
              .agg(F.sum("count_sale").alias("sold")))
    known = products.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
    per = (weekly.join(known, "product_id").groupBy("category_id", "week_number").agg(F.sum("sold").alias("sold"))
           .join(F.broadcast(days), "week_number"))
    total = F.sum("sold").over(Window.partitionBy("category_id"))
    return per.select("category_id", "week_number",
                      ((F.col("sold") / F.col("week_days")) / (total / all_days)).alias("week_seasonal_factor"))
