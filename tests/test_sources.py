"""Reading sources with declared schemas."""

import os
import shutil
import tempfile

import pytest

from pricelens.sources.schemas import SOURCES
from pricelens.sources.tables import MissingTableError, load_sources, read_table

from .frames import assert_same_rows, spark_result


@pytest.mark.parametrize("name", ["products", "counterparty", "category_dim", "pricing_final",
                                  "pricing_types", "sales_register"])
def test_csv_round_trip_keeps_declared_types(spark, sf_tiny, name):
    out = tempfile.mkdtemp(prefix="pricelens-csv-")
    original = read_table(spark, sf_tiny, name)
    (original.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(os.path.join(out, f"{name}.csv")))
    back = read_table(spark, out, name, fmt="csv")
    assert [f.dataType for f in back.schema] == [f.dataType for f in SOURCES[name]]
    assert_same_rows(spark_result(back), spark_result(original))


def test_codes_keep_leading_zeros(spark, sf_tiny):
    codes = [r["product_code"] for r in read_table(spark, sf_tiny, "products").collect()]
    assert any(c.startswith("00-0") for c in codes)


def test_missing_source_table_is_named(spark, sf_tiny):
    partial = tempfile.mkdtemp(prefix="pricelens-src-")
    for name in SOURCES:
        if name != "weekly_seasonality":
            shutil.copy(os.path.join(sf_tiny, f"{name}.parquet"), partial)
    with pytest.raises(MissingTableError) as err:
        load_sources(spark, partial)
    assert err.value.table == "weekly_seasonality"
