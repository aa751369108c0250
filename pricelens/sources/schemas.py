"""Declared schemas of the source tables and the written snapshot tables.

Tables are always read with these schemas, never inferred: product codes stay
text with their leading zeros, dates stay dates and timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_REGISTER = _schema(
    ("recorder_id", S), ("line_number", I), ("recorder_type", S), ("period", TS),
    ("product_id", S), ("counterparty_id", S), ("quantity", D), ("sale", D),
    ("vat", D), ("discount", D), ("cost_ex_vat", D), ("recorded_at", TS),
)

PRICE_CHANGE_COEFFICIENTS = _schema(
    ("product_id", S), ("current_price_date", DATE), ("last_price_date", DATE),
    ("periodic", I),
    ("koef_change_sale", D), ("koef_change_revenue", D), ("koef_change_profit", D),
    ("koef_var_sale", D), ("koef_var_revenue", D), ("koef_var_profit", D),
    ("current_price", D), ("last_price", D), ("delta_price", D),
)

PRODUCTS = _schema(
    ("product_id", S), ("product_code", S), ("name", S), ("category_id", S),
    ("assortment_status", S),
)

COUNTERPARTY = _schema(("counterparty_id", S), ("kind", S), ("name", S))

CATEGORY_DIM = _schema(("guid", S), ("name_1", S), ("name_2", S), ("name_3", S), ("name_4", S))

WEEKLY_SEASONALITY = _schema(("category_id", S), ("week_number", I), ("week_seasonal_factor", D))

PRICING_FINAL = _schema(("date", TS), ("product_id", S), ("algorithm", L))

PRICING_TYPES = _schema(("type_id", L), ("type_name", S))

SOURCES: dict[str, T.StructType] = {
    "sales_register": SALES_REGISTER,
    "price_change_coefficients": PRICE_CHANGE_COEFFICIENTS,
    "products": PRODUCTS,
    "counterparty": COUNTERPARTY,
    "category_dim": CATEGORY_DIM,
    "weekly_seasonality": WEEKLY_SEASONALITY,
    "pricing_final": PRICING_FINAL,
    "pricing_types": PRICING_TYPES,
}

# ---- snapshot tables -------------------------------------------------------

REPRICE_ATTRIBUTES = [
    ("last_price_date", DATE), ("periodic", I),
    ("koef_change_sale", D), ("koef_change_revenue", D), ("koef_change_profit", D),
    ("koef_var_sale", D), ("koef_var_revenue", D), ("koef_var_profit", D),
    ("current_price", D), ("last_price", D), ("delta_price", D),
]

MEASURES = [("count_sale", D), ("sum_sale", D), ("sum_sale_clean", D), ("cost_price_clean", D)]

DAILY_REPRICE_SALES = _schema(
    ("product_id", S), ("date", DATE), ("current_price_date", DATE),
    *REPRICE_ATTRIBUTES, *MEASURES,
)

SALES_AND_COEFFS = _schema(
    *[(f.name, f.dataType) for f in DAILY_REPRICE_SALES.fields],
    ("category_id", S), ("product_code", S), ("name", S),
    ("clean_count_sale", D), ("fact_revenue_clean", D), ("fact_profit_clean", D),
)

HIERARCHY = _schema(
    ("category_id", S), ("department_name", S), ("name_2", S), ("name_3", S),
    ("name_4", S), ("category_name", S),
)

ALGORITHMS_REPRICES = _schema(
    ("current_price_date", DATE), ("product_id", S), ("algorithm_name", S), ("algorithm_id", L),
)

ASSORTMENT_STATUS_PRODUCTS = _schema(("product_code", S), ("product_id", S), ("class_product", S))

WRITE_DATE = _schema(("write_date", TS))

T_TEST_RESULTS = _schema(
    ("product_code", S), ("current_price_date", DATE),
    ("tt_string_conclusion_sales", S), ("tt_string_conclusion_profit", S),
    ("tt_string_conclusion_revenue", S),
    ("norm_usage_sales", B), ("norm_usage_profit", B), ("norm_usage_revenue", B),
)

K_METRICS_NEW = _schema(
    ("product_code", S), ("product_id", S), ("date", DATE), ("current_price_date", DATE),
    ("current_price", D), ("last_price", D),
    ("koef_change_sale", D), ("koef_change_revenue", D), ("koef_change_profit", D),
    ("koef_var_sale", D), ("koef_var_revenue", D), ("koef_var_profit", D),
    ("clean_count_sale", D), ("clean_count_sale_mean", D),
    ("fact_revenue_clean", D), ("fact_revenue_clean_mean", D),
    ("fact_profit_clean", D), ("fact_profit_clean_mean", D),
)

# Snapshot tables in the order they are written, with their schemas. The
# first five are required by readers; the two derived ones are optional.
SNAPSHOT_TABLES: dict[str, T.StructType] = {
    "sales_and_coeffs": SALES_AND_COEFFS,
    "hierarchy": HIERARCHY,
    "algorithms_reprices": ALGORITHMS_REPRICES,
    "assortment_status_products": ASSORTMENT_STATUS_PRODUCTS,
    "write_date": WRITE_DATE,
    "t_test_results": T_TEST_RESULTS,
    "k_metrics_new": K_METRICS_NEW,
}
REQUIRED_SNAPSHOT_TABLES = (
    "sales_and_coeffs", "hierarchy", "algorithms_reprices",
    "assortment_status_products", "write_date",
)
OPTIONAL_SNAPSHOT_TABLES = ("t_test_results", "k_metrics_new")
