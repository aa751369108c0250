"""Reports on the effects of repricing, against plain Python over the same fact rows."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import dims, distribution, effects, register, seasonality, selection
from pricelens.plans import jobs
from pricelens.plans.workspace import Workspace
from pricelens.sources import snapshot

from .frames import assert_same_rows, spark_result

D = dt.date
CLEANED = {"sales": "clean_count_sale", "revenue": "fact_revenue_clean", "profit": "fact_profit_clean"}


@pytest.fixture(scope="module")
def fact(spark, odd_dir):
    return jobs.sales_and_coeffs(spark, odd_dir)


@pytest.fixture(scope="module")
def rows(fact):
    return [r.asDict() for r in fact.collect()]


def by(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def test_category_effects_add_up_at_each_level(spark):
    hierarchy = spark.createDataFrame(
        [("c1", "01 A", "x", None, None, "x"), ("c2", "01 A", None, None, "deep", "deep"), ("c3", "02 B", "x", None, None, "x")],
        "category_id string, department_name string, name_2 string, name_3 string, name_4 string, category_name string")
    fact = spark.createDataFrame([("a", "p1", "c1"), ("a", "p0", "c2"), ("b", "p2", "c3"), ("c", "p3", None), ("d", "p4", "gone")],
                                 "product_code string, product_id string, category_id string")
    tests = spark.createDataFrame([(c, "sales", "up", e) for c, e in
                                   (("a", "positive"), ("a", "unknown"), ("b", "negative"), ("c", "positive"), ("d", "unknown"))],
                                  "product_code string, metric string, direction string, effect string")
    found = effects.category_effect_summary(tests, fact, hierarchy)
    assert_same_rows(spark_result(found), (found.columns, [
        (0, None, None, None, None, "sales", "up", 5, 2, 1, 2),
        (1, "01 A", None, None, None, "sales", "up", 2, 1, 0, 1),
        (1, "02 B", None, None, None, "sales", "up", 1, 0, 1, 0),
        (2, "02 B", "x", None, None, "sales", "up", 1, 0, 1, 0),
        (4, "01 A", None, None, "deep", "sales", "up", 2, 1, 0, 1)]))


def test_price_elasticity_is_the_least_squares_slope(fact, rows):
    points = defaultdict(list)
    for (category, _, day), group in by(rows, "category_id", "product_id", "current_price_date").items():
        before = [r["clean_count_sale"] for r in group if r["date"] < day]
        after = [r["clean_count_sale"] for r in group if r["date"] >= day]
        new, old = group[0]["current_price"], group[0]["last_price"]
        if category and before and after and new and old and new != old:
            points[category].append((math.log(new / old), math.log(np.mean(after) / np.mean(before))))
    expected = []
    for category, pairs in points.items():
        x, y = np.array(pairs).T
        n, slope, error = len(x), None, None
        if n > 1 and np.ptp(x) > 1e-6:
            slope = np.polyfit(x, y, 1)[0]
            if n > 2:
                rest = y - y.mean() - slope * (x - x.mean())
                error = math.sqrt(rest @ rest / (n - 2) / ((x - x.mean()) @ (x - x.mean())))
        expected.append((category, n, slope, error))
    found = effects.price_elasticity(fact)
    assert expected
    assert_same_rows(spark_result(found), (found.columns, expected), rel=1e-5)


def test_all_zero_counts_each_selected_repricing_once(spark):
    selected = spark.createDataFrame([("a", D(2023, 5, i)) for i in (1, 2, 3, 4)], "product_code string, current_price_date date")
    slice_ = spark.createDataFrame(
        [("a", D(2023, 5, 1), 0.0, 0.0, 0.0), ("a", D(2023, 5, 2), 0.0, None, 0.0), ("a", D(2023, 5, 3), 0.0, float("nan"), 0.0),
         ("b", D(2023, 5, 1), 0.0, 0.0, 0.0)],
        "product_code string, current_price_date date, koef_change_sale double, koef_change_revenue double, koef_change_profit double")
    found = distribution.selection_all_zero(selected, {"old": slice_, "new": slice_.limit(0)})
    assert sorted(map(tuple, found.collect())) == [("new", 4, 0, 0.0), ("old", 4, 1, 25.0)]
    nothing = distribution.selection_all_zero(selected.limit(0), {"old": slice_})
    assert tuple(nothing.first()) == ("old", 0, 0, None)


def test_window_sales_appear_once_per_algorithm(spark, fact, rows):
    first = rows[0]
    decided = spark.createDataFrame(
        [(first["product_id"], first["current_price_date"], n) for n in ("one", "one", "two", None, "other")],
        "product_id string, current_price_date date, algorithm_name string")
    inside = [r for r in rows if (r["product_id"], r["current_price_date"]) == (first["product_id"], first["current_price_date"])
              and r["date"] <= first["date"]]
    found = selection.algorithm_window_sales(fact, decided, None, first["date"], ["one", "two"])
    assert found.count() == 2 * len(inside) > 0
    assert selection.algorithm_window_sales(fact, decided, None, None, []).count() == 0


def test_seasonal_factors_average_to_one(spark):
    rules = register.SaleRules(as_of="2023-03-01")
    lines = spark.createDataFrame(
        [("p", dt.datetime(2023, 1, 3), 3.0), ("q", dt.datetime(2023, 1, 8, 23), 4.0), ("p", dt.datetime(2023, 1, 1), 2.0),
         ("p", dt.datetime(2023, 3, 1), 9.0), ("none", dt.datetime(2023, 1, 3), 9.0), ("gone", dt.datetime(2023, 1, 3), 9.0)],
        "product_id string, period timestamp_ntz, count_sale double")
    products = spark.createDataFrame([("p", "c"), ("q", "c"), ("none", None)], "product_id string, category_id string")
    found = seasonality.seasonality_factors(lines, products, rules)
    # 59 days; week 1 has seven of them, week 52 only the first of January.
    assert_same_rows(spark_result(found), (found.columns, [("c", 1, (7 / 7) / (9 / 59)), ("c", 52, 2 / (9 / 59))]))


def test_verdict_changes_swap_with_the_dates(spark):
    schema = ("product_code string, current_price_date date, tt_string_conclusion_sales string, "
              "tt_string_conclusion_revenue string, tt_string_conclusion_profit string")
    day = D(2023, 5, 1)
    old = spark.createDataFrame([("a", day, "x", "y", "z"), ("gone", day, "x", "x", "x")], schema)
    new = spark.createDataFrame([("a", day, "x", "n", "z"), ("new", day, "x", "x", "x")], schema)
    changes = {tuple(r) for r in effects.verdict_changes(old, new).collect()}
    assert ("a", day, "revenue", "y", "n") in changes and len(changes) == 7
    assert {(c, d, m, b, a) for c, d, m, a, b in changes} == {tuple(r) for r in effects.verdict_changes(new, old).collect()}
    assert effects.verdict_changes(old, old).count() == 0


def test_scorecard_has_every_repricing_and_is_published(spark, odd_dir, rows):
    card = jobs.reprice_scorecard(spark, odd_dir)
    found = {(r["product_id"], r["current_price_date"]): r for r in card.collect()}
    groups = by(rows, "product_id", "current_price_date")
    assert card.count() == len(found) == len(groups)
    decided = defaultdict(set)
    for r in jobs.algorithm_reprices(spark, odd_dir).where("algorithm_name IS NOT NULL").collect():
        decided[r["product_id"], r["current_price_date"]].add(r["algorithm_name"])
    for key, group in groups.items():
        r, day, width = found[key], key[1], dt.timedelta(group[0]["periodic"])
        assert r["days_before"] == sum(g["date"] < day for g in group)
        assert r["days_before"] + r["days_after"] == len(group)
        assert r["algorithms"] == (", ".join(sorted(decided[key])) or None)
        assert r["window_complete"] == (day - width >= D(2023, 1, 1) and day + width < D(2024, 2, 1))


@pytest.mark.parametrize("job, table", [
    (jobs.sales_and_coeffs, "sales_and_coeffs"), (jobs.category_hierarchy, "hierarchy"),
    (jobs.algorithm_reprices, "algorithms_reprices"), (jobs.assortment_status, "assortment_status_products"),
    (jobs.register_exclusions, "register_exclusions"), (jobs.seasonality_factors, "weekly_seasonality")])
def test_results_are_written_as_tables(spark, odd_dir, job, table):
    rows = job(spark, odd_dir)
    root = Workspace.of(spark, odd_dir).tables_root
    assert_same_rows(spark_result(snapshot.published(spark, root, table)), spark_result(rows))


def test_a_table_is_replaced_when_its_inputs_change(spark, tmp_path):
    root = str(tmp_path)
    first = snapshot.publish(spark, root, "t", spark.range(3), "before")
    assert snapshot.publish(spark, root, "t", spark.range(9), "before").count() == 3
    assert snapshot.publish(spark, root, "t", spark.range(5), "after").count() == 5
    assert snapshot.published(spark, root, "t").agg(F.count("*")).first()[0] == 5
    assert first.count() == 3


def test_weekday_profile_counts_a_day_in_several_windows_once(spark):
    monday = D(2023, 5, 1)
    rows = [("p", monday, D(2023, 4, 25), "c", 2.0, 20.0, 4.0), ("p", monday, D(2023, 5, 5), "c", 3.0, 30.0, 5.0),
            ("q", monday, D(2023, 5, 5), "c", 1.0, 10.0, 1.0), ("p", D(2023, 5, 2), D(2023, 5, 5), "c", 4.0, 40.0, 8.0),
            ("p", D(2024, 1, 2), D(2024, 1, 1), "c", 9.0, 9.0, 9.0)]
    fact = spark.createDataFrame([(p, d, r, p, c, *m) for p, d, r, c, *m in rows],
                                 "product_id string, date date, current_price_date date, product_code string, category_id string, "
                                 "clean_count_sale double, fact_revenue_clean double, fact_profit_clean double")
    tree = spark.createDataFrame([("c", "01 A", None, None, None, "01 A")],
                                 "category_id string, department_name string, name_2 string, name_3 string, name_4 string, category_name string")
    found = dims.weekday_sales_profile(dims.sales_with_calendar(fact, tree))
    assert_same_rows(spark_result(found), (found.columns, [("01 A", 0, 2, 4.0, 40.0, 6.0, 2.0, 0.5), ("01 A", 1, 1, 4.0, 40.0, 8.0, 4.0, 0.5)]))
