"""The normality test of short series, against published values and direct computation."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from pricelens.functions.normality import with_anderson_darling
from pricelens.operators.ttest import reprice_normality


def anderson_darling(spark, series):
    frame = spark.createDataFrame(list(enumerate(series)), "id long, xs array<double>")
    stats = frame.select("id", F.explode("xs").alias("x")).groupBy("id").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("deviation"))
    rows = with_anderson_darling(frame.join(stats, "id", "left"), "xs", "mean", "deviation", "a", "p").collect()
    return {r["id"]: (r["a"], r["p"]) for r in rows}


def directly(values):
    n, mean = len(values), sum(values) / len(values)
    deviation = math.sqrt(sum((x - mean) ** 2 for x in values) / (n - 1))
    z = [(x - mean) / deviation / math.sqrt(2) for x in sorted(values)]
    total = sum((2 * i + 1) * (math.log(math.erfc(-z[i]) / 2) + math.log(math.erfc(z[n - 1 - i]) / 2)) for i in range(n))
    return (-n - total / n) * (1 + 0.75 / n + 2.25 / n ** 2)


def test_statistic_equals_direct_computation(spark):
    rng = random.Random(5)
    series = [[rng.gauss(40, 9) for _ in range(n)] for n in (8, 15, 31, 60)]
    series += [[rng.expovariate(1) for _ in range(n)] for n in (8, 31, 60)] + [[0.0] * 59 + [900.0], [1.0, 2.0] * 10]
    found = anderson_darling(spark, series + [[1.0] * 20, [1.0, 2.0, 4.0], []])
    for i, values in enumerate(series):
        assert found[i][0] == pytest.approx(directly(values), rel=1e-5, abs=1e-5)
    assert [found[len(series) + i] for i in range(3)] == [(None, None)] * 3


def test_levels_agree_with_published_critical_values(spark):
    """Of normal series of 20 values, 10, 5 and 1 % exceed 0.631, 0.752 and 1.035, and their p-values say so."""
    rng = random.Random(11)
    found = anderson_darling(spark, [[rng.gauss(0, 1) for _ in range(20)] for _ in range(6000)]).values()
    for level, critical in ((0.10, 0.631), (0.05, 0.752), (0.01, 1.035)):
        assert sum(a > critical for a, _ in found) / 6000 == pytest.approx(level, abs=0.012)
        assert all((p < level) == (a > critical) for a, p in found if abs(a - critical) > 0.01)


def test_flags_of_repricings(spark):
    rng, day = random.Random(2), date(2024, 3, 1)
    series = {"bell": [rng.gauss(50, 5) for _ in range(30)], "spikes": [0.0] * 27 + [80.0, 95.0, 400.0],
              "flat": [3.0] * 30, "short": [1.0, 5.0, 2.0], "short flat": [2.0] * 3, "pair": [2.0] * 2, "none": [None] * 9}
    rows = [(code, code, day, day + timedelta(i - 15), 1.0, x, x, x) for code, xs in series.items() for i, x in enumerate(xs)]
    fact = spark.createDataFrame(rows, "product_code string, product_id string, current_price_date date, date date, delta_price double, "
                                       "clean_count_sale double, fact_revenue_clean double, fact_profit_clean double")
    flags = {r["product_code"]: r["is_normal"] for r in reprice_normality(fact).where("metric = 'sales'").collect()}
    assert flags == {"bell": True, "spikes": False, "flat": False, "short": None, "short flat": False, "pair": None, "none": None}
