"""Reports without a fixed SQL statement, checked against direct computation."""

from collections import Counter

from pyspark.sql import functions as F

from pricelens.functions import bins
from pricelens.plans import jobs


def test_approx_product_counters_within_five_percent(spark, sf_small):
    approx = {r["department_name"]: r for r in jobs.approx_product_counters(spark, sf_small).collect()}
    exact = (jobs.sales_with_calendar(spark, sf_small).groupBy("department_name")
             .agg(F.countDistinct("product_code").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        a = approx[r["department_name"]]
        assert a["rows_exact"] == r["rows"]
        assert abs(a["products_approx"] - r["n"]) <= 0.05 * r["n"]


def _brute_histogram(values):
    counts = Counter()
    for v in values:
        if v is None or v != v or v == 0 or v == float("-inf"):
            continue
        counts[sum(1 for e in bins.EDGES if e < v)] += 1
    return counts


def test_new_metric_histogram_by_brute_force(spark, sf_small):
    out = jobs.new_metric_distribution(spark, sf_small).collect()
    selected = {(r["product_code"], r["current_price_date"]) for r in jobs.reprice_list(spark, sf_small).collect()}
    for metric, table in (("new", jobs.k_metrics_new(spark, sf_small)), ("old", jobs.sales_and_coeffs(spark, sf_small))):
        rows = (table.where(F.col("product_code").isNotNull())
                .groupBy("product_code", "current_price_date")
                .agg(F.min_by(F.struct("koef_change_sale", "koef_change_revenue", "koef_change_profit"),
                              "product_id").alias("k")).collect())
        chosen = [r["k"] for r in rows if (r["product_code"], r["current_price_date"]) in selected]
        n = len(chosen)
        for name, col in (("sales", 0), ("revenue", 1), ("profit", 2)):
            want = _brute_histogram([k[col] for k in chosen])
            got = {r["bin"]: r for r in out if r["metric"] == metric}
            assert len(got) == 101
            for b in range(101):
                assert got[b][name] == want.get(b, 0)
                assert got[b][f"{name}_pct"] == round(100 * want.get(b, 0) / n, 4)
