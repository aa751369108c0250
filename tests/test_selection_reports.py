"""Selections, their option counts and verdict rings against plain Python over the fact's rows."""

from collections import Counter, defaultdict

import pytest

from pricelens.operators.selection import ABOUT, AT_LEAST, AT_MOST, LEVELS, FilterSpec, selection_option_counts
from pricelens.operators.selection import reprice_list as select_repricings
from pricelens.plans import jobs

SPECS = {
    "nothing": FilterSpec(),
    "threshold": FilterSpec.of(thresholds={"koef_change_sale": (10, AT_LEAST), "delta_price": (0, AT_MOST)}),
    "about": FilterSpec.of(thresholds={"koef_change_profit": (0, ABOUT)}),
    "price": FilterSpec.of(price_lo=200, price_hi=900),
    "classes": FilterSpec.of(classes=["A", "C"], thresholds={"koef_change_sale": (10, AT_LEAST)}),
}


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return (jobs.sales_and_coeffs(spark, odd_dir).collect(), jobs.category_hierarchy(spark, odd_dir).collect(),
            jobs.assortment_status(spark, odd_dir).collect())


def meets(value, threshold):
    if value is None or value != value:
        return False
    limit = float(threshold.value)
    return {AT_MOST: value <= limit, AT_LEAST: value >= limit, ABOUT: abs(value - limit) <= 0.05}[threshold.mode]


def plain_selection(tables, spec):
    fact, hierarchy, status = tables
    categories = {h["category_id"] for h in hierarchy if all(h[level] in names for level, names in spec.levels)}
    classes = defaultdict(list)
    for s in status:
        if not spec.classes or s["class_product"] in spec.classes:
            classes[s["product_code"]].append((s["product_id"], s["class_product"]))
    low, high = spec.price_lo or -1e99, spec.price_hi or 1e99
    prices, own = defaultdict(list), {}
    for r in fact:
        if low <= r["current_price"] <= high:
            prices[r["product_code"]].append(r["current_price"])
        key = r["product_code"], r["current_price_date"]
        own[key] = min(own.get(key, (r["product_id"], r["current_price"])), (r["product_id"], r["current_price"]))
    found = set()
    for r in fact:
        code = r["product_code"]
        if (code is not None and r["category_id"] in categories and code in classes and code in prices
                and all(meets(r[c], t) for c, t in spec.thresholds)):
            price = own[code, r["current_price_date"]][1]
            found.add((code, r["current_price_date"], True, *min(classes[code]), price if low <= price <= high else min(prices[code])))
    return found


@pytest.mark.parametrize("name", SPECS)
def test_repricings_under_each_filter(spark, odd_dir, tables, name):
    rows = jobs.reprice_list(spark, odd_dir, SPECS[name]).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == plain_selection(tables, SPECS[name])


def test_repricings_of_chosen_categories(spark, odd_dir, tables):
    top = Counter(h["department_name"] for h in tables[1]).most_common(2)
    spec = FilterSpec.of(levels={"department_name": [name for name, _ in top]}, classes=["B", "D"])
    found = jobs.reprice_list(spark, odd_dir, spec).collect()
    assert found and set(map(tuple, found)) == plain_selection(tables, spec)


def test_option_counts_are_sizes_of_selections(spark, odd_dir, tables):
    department = Counter(h["department_name"] for h in tables[1]).most_common(1)[0][0]
    spec = FilterSpec.of(levels={"department_name": [department]}, classes=["A", "C"], thresholds={"delta_price": (0, AT_LEAST)}, price_hi=2000)
    found = jobs.selection_option_counts(spark, odd_dir, spec).collect()
    expected = {("class_product", c): len(plain_selection(tables, FilterSpec(spec.thresholds, spec.levels, (c,), None, 2000))) for c in "ABCD"}
    for level in LEVELS:
        for value in {h[level] for h in tables[1]} - {None}:
            levels = {**dict(spec.levels), level: (value,)}
            expected[level, value] = len(plain_selection(tables, FilterSpec(spec.thresholds, tuple(levels.items()), spec.classes, None, 2000)))
    assert len(found) == len(expected) and {(r[0], r[1]): r[2] for r in found} == expected
    assert sum(expected.values())


def test_options_of_an_empty_fact(spark):
    index = spark.createDataFrame([], "product_code string, current_price_date date, product_id string, category_id string, current_price double, "
                                  "koef_change_sale double, koef_change_revenue double, koef_change_profit double, delta_price double")
    tree = spark.createDataFrame([("c", "01 A", "x", None, None)], "category_id string, department_name string, name_2 string, name_3 string, name_4 string")
    status = spark.createDataFrame([("p", "p", "A")], "product_id string, product_code string, class_product string")
    assert select_repricings(index, tree, status).collect() == []
    assert {tuple(r) for r in selection_option_counts(index, tree, status).collect()} == {
        ("department_name", "01 A", 0), ("name_2", "x", 0), *(("class_product", c, 0) for c in "ABCD")}


@pytest.mark.parametrize("name", ["nothing", "classes"])
def test_verdict_rings(spark, odd_dir, tables, name):
    chosen = {r[:2] for r in plain_selection(tables, SPECS[name])}
    tests = [t for t in jobs.reprice_ttest(spark, odd_dir).collect() if (t["product_code"], t["current_price_date"]) in chosen]
    expected = Counter()
    for t in tests:
        path = t["metric"], t["direction"], t["effect"]
        expected.update([(1, path[0], None, None), (2, *path[:2], None), (3, *path)])
    found = jobs.verdict_rings(spark, odd_dir, SPECS[name]).collect()
    assert len(found) == len(expected) and {tuple(r)[:4]: r["repricings"] for r in found} == expected


def test_fact_by_product_keeps_products_together(spark, odd_dir):
    rows = jobs.fact_by_product(spark, odd_dir, max_rows=40).collect()
    counts = Counter(r["product_id"] for r in jobs.sales_and_coeffs(spark, odd_dir).collect())
    assert {r["product_id"]: r["row_count"] for r in rows} == counts
    [total] = {r["total_files"] for r in rows}
    assert total > 5 and sum(r["file_count"] for r in rows) < len(rows) + total
