import datetime as dt

from pyspark.sql import functions as F

from pricelens.functions.text import long_date_ru, short_title, with_write_date


def test_long_russian_date(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 5),), (dt.date(2024, 12, 31),), (None,)], "d date")
    got = [r["s"] for r in df.select(long_date_ru(F.col("d")).alias("s")).collect()]
    assert got == ["5 марта 2023 г.", "31 декабря 2024 г.", None]


def test_short_title_counts_characters(spark):
    df = spark.createDataFrame([("я" * 39,), ("я" * 40,), ("Ключ  гаечный " + "x" * 30,)], "n string")
    got = [r["t"] for r in df.select(short_title(F.col("n")).alias("t")).collect()]
    assert got[0] == "я" * 39
    assert got[1] == "я" * 40 + "..."
    assert got[2] == ("Ключ  гаечный " + "x" * 30)[:40] + "..."


def test_write_date_attached_to_every_row(spark):
    facts = spark.range(5)
    stamp = spark.createDataFrame([(dt.datetime(2024, 2, 1, 6, 30),)], "write_date timestamp_ntz")
    out = with_write_date(facts, stamp).collect()
    assert len(out) == 5 and {r["write_date"] for r in out} == {dt.datetime(2024, 2, 1, 6, 30)}
