"""Edge cases on small hand-made rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pricelens.functions import bins, stats
from pricelens.operators import audits, distribution, fact, register, selection, smoothing, ttest, windows
from pricelens.operators.selection import ABOUT, ANY, AT_LEAST, AT_MOST, FilterSpec
from pricelens.sources import schemas

from .frames import broadcast_part

D = dt.date
T = dt.datetime


def register_rows(spark, rows):
    base = dict(recorder_type=register.SALES_INVOICE_TYPE, counterparty_id="buyer-1", quantity=1.0,
                sale=120.0, vat=20.0, discount=0.0, cost_ex_vat=50.0, recorded_at=T(2023, 1, 1),
                period=T(2023, 5, 1, 12))
    full = []
    for i, r in enumerate(rows):
        rec = dict(base, recorder_id=f"doc-{i}", line_number=1, product_id="p1")
        rec.update(r)
        full.append(tuple(rec[f.name] for f in schemas.SALES_REGISTER.fields))
    return spark.createDataFrame(full, schemas.SALES_REGISTER)


def buyers(spark):
    return spark.createDataFrame(
        [("buyer-1", "ЧастноеЛицо", "a"), ("company", "Организация", "b"),
         ("blank-kind", " Организация", "c"), ("person", "ИндивидуальныйПредприниматель", "d")],
        schemas.COUNTERPARTY)


def reprice_rows(spark, rows):
    base = dict(last_price_date=None, periodic=14, koef_change_sale=1.0, koef_change_revenue=2.0,
                koef_change_profit=3.0, koef_var_sale=0.1, koef_var_revenue=0.2, koef_var_profit=0.3,
                current_price=100.0, last_price=None, delta_price=None)
    full = []
    for r in rows:
        rec = dict(base, product_id="p1")
        rec.update(r)
        full.append(tuple(rec[f.name] for f in schemas.PRICE_CHANGE_COEFFICIENTS.fields))
    return spark.createDataFrame(full, schemas.PRICE_CHANGE_COEFFICIENTS)


# ---- register ----------------------------------------------------------------

def test_latest_version_wins_and_copies_collapse(spark):
    rows = register_rows(spark, [
        dict(recorder_id="d", sale=10.0, recorded_at=T(2023, 3, 1)),
        dict(recorder_id="d", sale=30.0, recorded_at=T(2023, 3, 5)),
        dict(recorder_id="d", sale=30.0, recorded_at=T(2023, 3, 5)),
        dict(recorder_id="d", sale=20.0, recorded_at=T(2023, 3, 3)),
    ])
    cur = register.current_lines(rows).collect()
    assert len(cur) == 1 and cur[0]["sale"] == 30.0


def test_qualification_and_normalisation(spark):
    period = T(2023, 5, 1, 10)
    rows = register_rows(spark, [
        dict(recorder_id="ok-private", period=period, counterparty_id="buyer-1", quantity=5.0,
             sale=600.0, vat=100.0, discount=12.0, cost_ex_vat=250.0),
        dict(recorder_id="ok-other", period=period, counterparty_id="person", quantity=5.0,
             sale=600.0, vat=100.0, discount=None, cost_ex_vat=None),
        dict(recorder_id="ok-blank-kind", period=period, counterparty_id="blank-kind", quantity=2.0),
        dict(recorder_id="ok-unknown-buyer", period=period, counterparty_id="nobody", quantity=2.0),
        dict(recorder_id="zero-qty", period=period, quantity=0.0),
        dict(recorder_id="neg-qty", period=period, quantity=-1.0),
        dict(recorder_id="no-buyer", period=period, counterparty_id=None),
        dict(recorder_id="own", period=period, counterparty_id=register.OWN_COMPANY_ID),
        dict(recorder_id="return", period=period, recorder_type="DocumentRef.ВозвратТоваровОтКлиента"),
        dict(recorder_id="early", period=T(2022, 12, 31, 23, 59, 59)),
        dict(recorder_id="edge-end", period=T(2024, 2, 1)),
        dict(recorder_id="late", period=T(2024, 2, 1, 0, 0, 1)),
    ])
    out = {r["recorder_id"]: r for r in register.sales_normalized(rows, buyers(spark)).collect()}
    assert set(out) == {"ok-private", "ok-other", "ok-blank-kind", "ok-unknown-buyer", "edge-end"}
    p = out["ok-private"]
    assert p["count_sale"] == 1.0
    assert p["sum_sale"] == pytest.approx(120.0)
    assert p["sum_sale_clean"] == pytest.approx((600 - 100 + 12 / 1.2) / 5)
    assert p["cost_price_clean"] == pytest.approx(50.0)
    o = out["ok-other"]
    assert o["count_sale"] == 5.0 and o["sum_sale"] == 600.0
    assert o["sum_sale_clean"] is None and o["cost_price_clean"] is None
    assert out["ok-blank-kind"]["count_sale"] == 2.0
    assert out["ok-unknown-buyer"]["count_sale"] == 2.0
    excluded = {r["recorder_id"]: r["reason"] for r in register.register_exclusions(rows).collect()}
    assert excluded == {"zero-qty": "quantity_not_positive", "neg-qty": "quantity_not_positive",
                        "no-buyer": "no_counterparty", "own": "own_company",
                        "return": "other_document_type", "early": "period_out_of_range",
                        "late": "period_out_of_range"}


def test_versions_are_sorted_after_the_shuffle_only(spark):
    current = register.current_lines(register_rows(spark, [dict(recorder_id="a", quantity=1.0, recorded_at=T(2023, 6, 1)),
                                                           dict(recorder_id="a", quantity=2.0, recorded_at=T(2023, 6, 2)),
                                                           dict(recorder_id="a", quantity=2.0, recorded_at=T(2023, 6, 2))]))
    assert [r["quantity"] for r in current.collect()] == [2.0]
    plan = current._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" not in plan


# ---- window join ----------------------------------------------------------------

def test_window_edges_and_overlaps(spark):
    reprices = reprice_rows(spark, [dict(current_price_date=D(2023, 6, 10), periodic=14),
                                    dict(current_price_date=D(2023, 6, 30), periodic=14)])
    rows = register_rows(spark, [
        dict(recorder_id="start", period=T(2023, 5, 27)),                  # d - 14 at midnight: in
        dict(recorder_id="before-start", period=T(2023, 5, 26, 23, 59, 59)),
        dict(recorder_id="last-day", period=T(2023, 6, 24, 23, 59, 59)),  # d + 14: in
        dict(recorder_id="edge-midnight", period=T(2023, 6, 25)),          # midnight after: in
        dict(recorder_id="after-edge", period=T(2023, 6, 25, 0, 0, 1)),    # out
        dict(recorder_id="both", period=T(2023, 6, 20, 12)),               # inside both windows
    ])
    lines = register.sales_normalized(rows, buyers(spark))
    pairs = windows.reprice_interval_join(lines, windows.reprice_events(reprices))
    got = sorted((r["recorder_id"], r["current_price_date"]) for r in pairs.collect())
    first, second = D(2023, 6, 10), D(2023, 6, 30)
    assert got == sorted([("start", first), ("last-day", first), ("edge-midnight", first),
                          ("both", first), ("both", second), ("last-day", second),
                          ("edge-midnight", second), ("after-edge", second)])
    fast = windows.daily_reprice_sales(lines, windows.reprice_events(reprices))
    direct = windows.daily_reprice_from_pairs(pairs, windows.reprice_events(reprices))
    assert sorted(fast.collect()) == sorted(direct.collect())
    overl = {r["recorder_id"]: r["windows"] for r in windows.overlapping_from_pairs(pairs).collect()}
    assert overl == {"both": 2, "last-day": 2, "edge-midnight": 2}
    fast = windows.overlapping_window_lines(lines, windows.reprice_events(reprices))
    assert sorted(fast.collect()) == sorted(windows.overlapping_from_pairs(pairs).collect())


def test_window_spans_stay_on_the_executors(spark):
    reprices = windows.reprice_events(reprice_rows(spark, [dict(current_price_date=D(2023, 6, 10), periodic=14)]))
    lines = register.sales_normalized(register_rows(spark, [dict(recorder_id="in", period=T(2023, 6, 1))]), buyers(spark))
    pairs = windows.reprice_interval_join(lines, reprices)
    assert [r["recorder_id"] for r in pairs.collect()] == ["in"]
    assert "Generate" not in broadcast_part(pairs)


def test_midnight_only_lines_on_the_edge_day(spark):
    reprices = windows.reprice_events(reprice_rows(spark, [dict(current_price_date=D(2023, 6, 10), periodic=1)]))
    rows = register_rows(spark, [dict(recorder_id="m", period=T(2023, 6, 12), sale=240.0),
                                 dict(recorder_id="n", period=T(2023, 6, 12, 8), sale=480.0)])
    daily = windows.daily_reprice_sales(register.sales_normalized(rows, buyers(spark)), reprices).collect()
    assert len(daily) == 1 and daily[0]["date"] == D(2023, 6, 12) and daily[0]["sum_sale"] == 240.0


def test_seasonality_factor_and_iso_week(spark):
    daily = spark.createDataFrame(
        [Row(product_id=p, date=d, current_price_date=D(2023, 1, 10), last_price_date=None, periodic=14,
             koef_change_sale=0.0, koef_change_revenue=0.0, koef_change_profit=0.0, koef_var_sale=0.0,
             koef_var_revenue=0.0, koef_var_profit=0.0, current_price=1.0, last_price=None,
             delta_price=None, count_sale=4.0, sum_sale=10.0, sum_sale_clean=None, cost_price_clean=2.0)
         for p, d in [("p1", D(2023, 1, 1)), ("p1", D(2023, 1, 2)), ("p2", D(2023, 1, 2)),
                      ("p3", D(2023, 1, 2))]], schemas.DAILY_REPRICE_SALES)
    products = spark.createDataFrame([("p1", "001", "n", "c1", None), ("p2", "002", "n", "c2", None),
                                      ("p3", "003", "n", None, None)], schemas.PRODUCTS)
    seas = spark.createDataFrame([("c1", 52, 2.0), ("c1", 1, 4.0), ("c2", 1, None)], schemas.WEEKLY_SEASONALITY)
    out = {(r["product_id"], r["date"]): r for r in fact.sales_and_coeffs(daily, products, seas).collect()}
    assert out[("p1", D(2023, 1, 1))]["clean_count_sale"] == 2.0        # ISO week 52
    assert out[("p1", D(2023, 1, 2))]["clean_count_sale"] == 1.0        # week 1
    assert out[("p1", D(2023, 1, 2))]["fact_revenue_clean"] == 0.01 / 4.0
    assert out[("p2", D(2023, 1, 2))]["clean_count_sale"] == 4.0        # null factor → 1
    assert out[("p3", D(2023, 1, 2))]["clean_count_sale"] == 4.0        # no category → 1
    assert out[("p1", D(2023, 1, 2))]["fact_profit_clean"] == 0.01 / 4.0
    gaps = {r["reason"]: r["fact_rows"] for r in fact.seasonality_gaps(
        fact.sales_and_coeffs(daily, products, seas), seas).collect()}
    assert gaps == {"no_category": 1, "category_without_factors": 0, "week_missing": 0, "null_factor": 1}


# ---- distributions ---------------------------------------------------------------

def slice_rows(spark, rows):
    return spark.createDataFrame([(f"c{i}", D(2023, 1, 1), *r) for i, r in enumerate(rows)],
                                 "product_code string, current_price_date date, koef_change_sale double, "
                                 "koef_change_revenue double, koef_change_profit double")


def test_zero_counts_are_null_safe(spark):
    nan = float("nan")
    s = slice_rows(spark, [(0.0, None, 5.0), (0.0, nan, 0.0), (0.0, 0.0, 0.0), (1.0, 0.0, None),
                           (None, None, None)])
    z = distribution.zero_indicators(s).first()
    assert (z["sale_zero"], z["revenue_zero"], z["profit_zero"]) == (3, 2, 2)
    assert (z["sale_zero_only"], z["revenue_zero_only"], z["profit_zero_only"]) == (1, 1, 0)
    assert (z["all_reprices_count"], z["all_zero"], z["all_zero_pct"]) == (5, 1, 20.0)
    table = {r["coefficient"]: r for r in distribution.zero_share_table(s).collect()}
    assert table["koef_change_sale"]["only_zero_count"] <= table["koef_change_sale"]["any_zero_count"]
    assert table["koef_change_profit"]["any_zero_pct"] == 40.0


def test_bins_match_counting_edges(spark):
    values = [-80.0, -79.99, -77.9, -77.89, -1e-9, 1e-9, 3.33, 127.99, 128.0, 128.01, 1e9,
              float("inf"), -1e9] + list(np.linspace(-85, 135, 301))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r["b"] for r in df.select(bins.bin_of(F.col("x")).alias("b")).collect()]
    want = [sum(1 for e in bins.EDGES if e < v) for v in values]
    assert got == want
    labels = bins.labels()
    assert labels[0] == "(-inf, -80.0]" and labels[1] == "(-80.0, -77.9]" and labels[100] == "(128.0, inf]"


def test_histogram_skips_zero_null_nan_and_minus_inf(spark):
    nan = float("nan")
    s = slice_rows(spark, [(0.0, None, nan), (float("-inf"), float("inf"), -80.0), (5.0, 5.0, 5.0)])
    h = {r["bin"]: r for r in distribution.coefficient_histogram(s).collect()}
    assert len(h) == 101
    assert sum(r["sales"] for r in h.values()) == 1
    assert sum(r["revenue"] for r in h.values()) == 2 and h[100]["revenue"] == 1
    assert h[0]["profit"] == 1
    assert h[100]["revenue_pct"] == round(100 / 3, 4)


def test_limits_ignore_nan_keep_inf(spark):
    f = slice_rows(spark, [(float("nan"), float("inf"), None), (2.0, 1.0, None), (-3.0, None, None)])
    out = {r["coefficient"]: r for r in distribution.coefficient_limits(f).collect()}
    assert (out["koef_change_sale"]["min_value"], out["koef_change_sale"]["max_value"]) == (-3.0, 2.0)
    assert out["koef_change_revenue"]["max_value"] == float("inf")
    assert out["koef_change_profit"]["min_value"] is None


def test_approx_quantiles_rank_bound(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.normal(0, 50, 3000)) + [float("nan"), float("inf"), None, 0.0]
    s = slice_rows(spark, [(None if v is None else float(v), 1.0, 1.0) for v in vals])
    finite = sorted(v for v in vals if v is not None and math.isfinite(v))
    n = len(finite)
    for r in distribution.approx_coefficient_quantiles(s).where("coefficient = 'koef_change_sale'").collect():
        smaller = sum(1 for v in finite if v < r["value"])
        not_larger = sum(1 for v in finite if v <= r["value"])
        assert r["n"] == n
        assert smaller <= r["q"] * n + 0.01 * n and not_larger >= r["q"] * n - 0.01 * n


# ---- selections -----------------------------------------------------------------

def test_threshold_modes(spark):
    nan = float("nan")
    f = spark.createDataFrame(
        [(f"c{i}", D(2023, 1, 1), "cat", s, 0.0, 0.0, dp) for i, (s, dp) in enumerate(
            [(10.0, -1.0), (9.99, -1.0), (float("inf"), -1.0), (nan, -1.0), (None, -1.0), (10.05, 0.0),
             (9.96, 1.0)])],
        "product_code string, current_price_date date, category_id string, koef_change_sale double, "
        "koef_change_revenue double, koef_change_profit double, delta_price double")

    def codes(spec):
        return sorted(r["product_code"] for r in selection.reprice_threshold_filter(f, spec).collect())

    assert codes(FilterSpec.of({"koef_change_sale": (10, AT_LEAST)})) == ["c0", "c2", "c5"]
    assert codes(FilterSpec.of({"koef_change_sale": (10, AT_MOST), "delta_price": ("", AT_MOST)})) == ["c0", "c1"]
    assert codes(FilterSpec.of({"koef_change_sale": (10, ABOUT)})) == ["c0", "c1", "c6"]
    assert codes(FilterSpec.of({"koef_change_sale": (10, ANY)})) == [f"c{i}" for i in range(7)]
    assert codes(FilterSpec.of({"koef_change_sale": (None, AT_LEAST)})) == [f"c{i}" for i in range(7)]


def test_hierarchy_filter_and_facets_with_nulls(spark):
    h = spark.createDataFrame(
        [("g1", "01 Tools", "Saws", None, None, "Saws"), ("g2", "01 Tools", None, None, None, "01 Tools"),
         ("g3", "10 Paint", "Brushes", "Flat", "Wide", "Wide"), ("g4", "2 Garden", None, "Odd", None, "Odd"),
         ("g5", "Misc", "Other", None, None, "Other")],
        "category_id string, department_name string, name_2 string, name_3 string, name_4 string, "
        "category_name string")
    chosen = selection.hierarchy_filter(h, {"department_name": ["01 Tools"], "name_2": []})
    assert sorted(r["category_id"] for r in chosen.collect()) == ["g1", "g2"]
    assert selection.hierarchy_filter(h, {"name_2": ["Saws", None]}).count() == 1
    facets = selection.hierarchy_facets(h, chosen).collect()
    by_level = {}
    for r in facets:
        by_level.setdefault(r["level"], []).append((r["sort_rank"], r["value"]))
    assert [v for _, v in sorted(by_level["department_name"])] == ["01 Tools", "10 Paint", "2 Garden", "Misc"]
    assert [v for _, v in sorted(by_level["name_2"])] == ["Saws"]
    # name_3 of rows sharing a chosen row's name_2 (null equals null here): g2's null name_2
    # matches g4's null name_2.
    assert [v for _, v in sorted(by_level["name_3"])] == ["Odd"]
    assert "name_4" not in by_level


# ---- per-product views, smoothing and tests ------------------------------------------

def fact_rows(spark, rows):
    base = dict(product_code="c1", product_id="p1", current_price_date=D(2023, 3, 10), last_price_date=None,
                periodic=14, koef_change_sale=0.0, koef_change_revenue=0.0, koef_change_profit=0.0,
                koef_var_sale=0.0, koef_var_revenue=0.0, koef_var_profit=0.0, current_price=10.9,
                last_price=-7.6, delta_price=1.0, count_sale=1.0, sum_sale=1.0, sum_sale_clean=1.0,
                cost_price_clean=0.0, category_id="c", name="x", clean_count_sale=1.0,
                fact_revenue_clean=1.0, fact_profit_clean=1.0)
    out = []
    for r in rows:
        rec = dict(base)
        rec.update(r)
        out.append(tuple(rec[f.name] for f in schemas.SALES_AND_COEFFS.fields))
    return spark.createDataFrame(out, schemas.SALES_AND_COEFFS)


def test_rolling_means_need_three_rows(spark):
    f = fact_rows(spark, [dict(date=D(2023, 3, d), clean_count_sale=float(d)) for d in (1, 2, 5, 9)])
    got = sorted((r["date"].day, r["clean_count_sale_mean"]) for r in smoothing.rolling_means(f).collect())
    assert got == [(1, None), (2, None), (5, (1 + 2 + 5) / 3), (9, (2 + 5 + 9) / 3)]


def _welch_python(a, b):
    na, nb = len(a), len(b)
    va, vb = np.var(a, ddof=1), np.var(b, ddof=1)
    se2 = va / na + vb / nb
    t = (np.mean(b) - np.mean(a)) / math.sqrt(se2)
    dof = se2 ** 2 / ((va / na) ** 2 / (na - 1) + (vb / nb) ** 2 / (nb - 1))
    return t, dof


def test_welch_matches_direct_computation(spark):
    before = [3.0, 4.0, 6.0, 2.0]
    after = [9.0, 7.0, 12.0, 8.0, 15.0]
    rows = [dict(date=D(2023, 3, 1 + i), clean_count_sale=v) for i, v in enumerate(before)]
    rows += [dict(date=D(2023, 3, 10 + i), clean_count_sale=v) for i, v in enumerate(after)]
    rows += [dict(product_code="c2", current_price_date=D(2023, 4, 1), date=D(2023, 4, 2), clean_count_sale=1.0)]
    rows += [dict(product_code="c3", current_price_date=D(2023, 4, 1), date=D(2023, 3, 30 + i % 2),
                  clean_count_sale=5.0) for i in range(2)]
    rows += [dict(product_code="c3", current_price_date=D(2023, 4, 1), date=D(2023, 4, 1 + i),
                  clean_count_sale=5.0) for i in range(2)]
    out = {(r["product_code"], r["metric"]): r for r in ttest.reprice_ttest(fact_rows(spark, rows)).collect()}
    t, dof = _welch_python(before, after)
    r = out[("c1", "sales")]
    assert r["t_stat"] == pytest.approx(t) and r["welch_df"] == pytest.approx(dof)
    assert r["significant"] == bool(abs(t) > stats.t_quantile_exact(dof))
    assert (r["direction"], r["effect"]) == ("up", "positive")
    assert out[("c2", "sales")]["t_stat"] is None and out[("c2", "sales")]["effect"] == "unknown"
    assert out[("c3", "sales")]["t_stat"] is None          # constant series: zero standard error
    verdicts = {r["product_code"]: r for r in ttest.ttest_results(fact_rows(spark, rows)).collect()}
    assert verdicts["c1"]["tt_string_conclusion_sales"] == "👍✅"
    assert verdicts["c2"]["tt_string_conclusion_sales"] == "👍❔"
    assert verdicts["c3"]["norm_usage_sales"] is False


def _tail_by_quadrature(t, dof):
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    u = np.linspace(1e-12, 1.0, 2_000_001)
    x = t + (1 - u) / u
    dens = np.exp(log_c - (dof + 1) / 2 * np.log1p(x * x / dof)) / (u * u)
    return float(np.trapezoid(dens, u))


@pytest.mark.parametrize("dof", [1.0, 1.05, 1.37, 1.999, 2.0, 2.6, 4.3, 9.0, 31.5, 250.0])
def test_critical_value_against_quadrature(spark, dof):
    df = spark.createDataFrame([(dof,)], "dof double")
    crit = stats.with_t_critical(df, "dof", "c").first()["c"]
    assert _tail_by_quadrature(crit, dof) == pytest.approx(0.025, rel=2e-3)


def test_chain_check(spark):
    r = reprice_rows(spark, [
        dict(current_price_date=D(2023, 1, 1), current_price=10.0),
        dict(current_price_date=D(2023, 2, 1), last_price_date=D(2023, 1, 1), current_price=12.0,
             last_price=10.0, delta_price=2.004),
        dict(current_price_date=D(2023, 3, 1), last_price_date=D(2023, 1, 15), current_price=11.0,
             last_price=12.0, delta_price=-1.1),
        dict(current_price_date=D(2023, 4, 1), last_price_date=D(2023, 3, 1), current_price=11.0,
             last_price=None, delta_price=None),
    ])
    got = sorted((x["current_price_date"].month, x["problem"]) for x in audits.reprice_chain_check(r).collect())
    assert got == [(3, "delta_price"), (3, "last_price_date"), (4, "delta_price"), (4, "last_price")]


def test_lateness_ignores_session_time_zone(spark):
    # 02:29 does not exist in Berlin on 2023-03-26 (clocks jump 02:00 → 03:00);
    # zone-less times are 59 minutes apart regardless of the session zone.
    rows = register_rows(spark, [dict(period=T(2023, 3, 26, 1, 30), recorded_at=T(2023, 3, 26, 2, 29)),
                                 dict(recorder_id="b", period=T(2023, 3, 26, 5), recorded_at=T(2023, 3, 26, 4))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = {r["bucket"]: r["lines"] for r in register.register_lateness(rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"negative": 1, "hour": 1, "day": 0, "week": 0, "later": 0}
