"""Market-adjusted effects, shelf prices and false discoveries, against plain Python over the same rows."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from pricelens.functions import stats
from pricelens.operators import market, ttest
from pricelens.plans import jobs
from pricelens.plans.workspace import Workspace

from .frames import assert_same_rows, broadcast_part, spark_result

START, AS_OF = dt.date(2023, 1, 1), dt.date(2024, 2, 1)


def ratio(a, b):
    return None if a is None or not b else a / b


def market_rows(lines, reprices, departments):
    """``lines``: (product, day, quantity); ``reprices``: (product, day, periodic)."""
    sold, changed = defaultdict(lambda: defaultdict(float)), defaultdict(set)
    for product, day, quantity in lines:
        sold[product][day] += quantity
    for product, day, _ in reprices:
        changed[product].add(day)
    for product, day, n in reprices:
        days = [day + dt.timedelta(i) for i in range(-n, n + 1)]
        if departments.get(product) is None or days[0] < START or days[-1] >= AS_OF:
            continue

        def change(products):
            before, after = (sum(sold[p].get(d, 0) for p in products for d in part) for part in (days[:n], days[n:]))
            return ratio(after / (n + 1), before / n)

        peers = [p for p in list(sold) if departments.get(p) == departments[product]
                 and not changed[p].intersection(days) and any(d in sold[p] for d in days)]
        own, others = change([product]), change(peers)
        both = ratio(own, others)
        yield product, day, departments[product], len(peers), own, others, None if both is None else 100 * (both - 1)


@pytest.mark.parametrize("folder", ["odd_dir", "sf_tiny"])
def test_market_adjusted_effect(spark, folder, request):
    path = request.getfixturevalue(folder)
    ws = Workspace.of(spark, path)
    names = {r.category_id: r.department_name for r in ws.hierarchy.collect()}
    departments = {r.product_id: names.get(r.category_id) for r in ws.src.products.collect()}
    lines = [(r.product_id, r.period.date(), r.count_sale) for r in ws.normalized.collect()]
    reprices = [(r.product_id, r.current_price_date, r.periodic) for r in ws.reprices.collect()]
    found = jobs.market_adjusted_effect(spark, path)
    expected = list(market_rows(lines, reprices, departments))
    assert expected and any(r[-1] is not None for r in expected)
    assert_same_rows(spark_result(found), (found.columns, expected))


def test_market_leaves_out_products_repriced_in_the_window(spark):
    day = dt.datetime(2023, 6, 10)
    sales = [("a", -1, 2.0), ("a", 1, 6.0), ("still", -2, 0.1), ("still", 0, 0.2), ("still", 2, 0.1), ("moved", -1, 50.0), ("later", 1, 1.0)]
    lines = spark.createDataFrame([(p, day + dt.timedelta(i), q) for p, i, q in sales], "product_id string, period timestamp_ntz, count_sale double")
    reprices = spark.createDataFrame([(p, (day + dt.timedelta(i)).date(), 2) for p, i in (("a", 0), ("moved", 2), ("later", 3))],
                                     "product_id string, current_price_date date, periodic int")
    products = spark.createDataFrame([(p, "c") for p in ("a", "still", "moved", "later")], "product_id string, category_id string")
    hierarchy = spark.createDataFrame([("c", "01 A")], "category_id string, department_name string")
    row = market.market_adjusted_effect(lines, reprices, products, hierarchy, "2024-02-01").where("product_id = 'a'").first()
    assert row.peers == 2 and row.own_change == pytest.approx(2) and row.peer_change == pytest.approx((1.3 / 3) / (0.1 / 2))


def test_shelf_price_check(spark, odd_dir):
    ws = Workspace.of(spark, odd_dir)
    reprices = [r.asDict() for r in ws.reprices.collect()]
    days = defaultdict(list)
    for r in reprices:
        days[r["product_id"]].append(r["current_price_date"])
    prices = {(r["product_id"], r["current_price_date"]): (r["current_price"], r["last_price"]) for r in reprices}
    keys = [(r.recorder_id, r.line_number) for r in ws.normalized.select("recorder_id", "line_number").collect()]
    newest = {}
    for r in ws.src.sales_register.collect():
        key = r.recorder_id, r.line_number
        if key not in newest or r.recorded_at > newest[key].recorded_at:
            newest[key] = r
    paid = defaultdict(list)
    for r in map(newest.get, keys):
        earlier = [d for d in days[r.product_id] if d <= r.period.date()]
        if earlier:
            paid[r.product_id, max(earlier)].append((r.sale + (r.discount or 0), r.quantity))
    expected = []
    for key, (new, old) in prices.items():
        own = paid[key]
        mean = sum(a for a, _ in own) / sum(q for _, q in own) if own else None
        nearer = sum(old is not None and abs(a / q - old) < abs(a / q - new) for a, q in own)
        expected.append((*key, new, old, len(own), mean, 100 * (mean / new - 1) if own and new else None, nearer))
    assert any(r[-1] for r in expected)
    found = jobs.shelf_price_check(spark, odd_dir)
    assert_same_rows(spark_result(found), (found.columns, expected))


def test_price_spans_stay_on_the_executors(spark):
    lines = spark.createDataFrame([("p", dt.datetime(2023, 3, 5, 10), 2.0, 18.0, 2.0), ("q", dt.datetime(2023, 3, 6), 1.0, 7.0, None)],
                                  "product_id string, period timestamp_ntz, quantity double, sale double, discount double")
    reprices = spark.createDataFrame([("p", dt.date(2023, 1, 2), 10.0, 8.0), ("q", dt.date(2023, 3, 6), 7.0, 8.0)],
                                     "product_id string, current_price_date date, current_price double, last_price double")
    checked = market.shelf_price_check(lines, reprices, "2024-02-01")
    assert sorted((r["product_id"], r["lines"], r["mean_price"]) for r in checked.collect()) == [("p", 1, 10.0), ("q", 1, 7.0)]
    assert "Generate" not in broadcast_part(checked)


def test_tail_of_student_t():
    t = np.array([0.0, 12.706205, 4.302653, -2.228139, 1.959964, 2.5, 40.0])
    df = np.array([5.0, 1.0, 2.0, 10.0, 1e7, 3.7, 80.0])
    found = stats.two_sided_tail(t, df)
    assert found[:5] == pytest.approx([1, 0.05, 0.05, 0.05, 0.05], abs=1e-6)
    assert found == pytest.approx([2 * stats.upper_tail(abs(a), b) for a, b in zip(t, df)], rel=1e-9)


def test_false_discoveries(spark):
    rng = np.random.default_rng(3)
    values = [*rng.uniform(0, 1, 300).round(2), *rng.uniform(0, 1e-3, 40), 0.0, 1.0, 1e-310]
    rows = [(f"p{i}", START, metric, None, "unknown", float(p)) for metric in ("sales", "profit") for i, p in enumerate(values[:None if metric == "sales" else 7])]
    tests = spark.createDataFrame(rows, "product_code string, current_price_date date, metric string, direction string, effect string, p_value double")
    expected = []
    for row in rows:
        own = [r[-1] for r in rows if r[2] == row[2]]
        adjusted = min(1.0, *(len(own) * p / sum(q <= p for q in own) for p in own if p >= row[-1]), math.inf)
        expected.append((*row, adjusted, adjusted <= 0.05))
    found = ttest.verdict_false_discovery(tests)
    assert_same_rows(spark_result(found), (found.columns, expected), rel=1e-12)


def test_verdicts_that_hold_were_significant(spark, sf_tiny):
    held = jobs.verdict_false_discovery(spark, sf_tiny)
    tests = jobs.reprice_ttest(spark, sf_tiny)
    key = ["product_code", "current_price_date", "metric"]
    assert held.count() == tests.where("t_stat IS NOT NULL").count()
    assert held.where("holds").join(tests.where("NOT significant"), key).isEmpty()
    assert held.where("adjusted_p < p_value").isEmpty()
