"""Statistical expressions: Student-t critical value and Welch test.

Everything here is a native Spark expression. The two-sided 5 % critical
value of Student's t at real-valued degrees of freedom has no built-in
function, so it is computed as follows:

* df ≥ 2: Hill's closed-form approximation (G. W. Hill, "Algorithm 396:
  Student's t-quantiles", CACM 13(10), 1970), accurate to about 1e-5 here;
* 1 ≤ df < 2, where that approximation drifts by several percent: linear
  interpolation in a grid of exact quantiles at df = 1.00, 1.01, ..., 2.00,
  solved once on the driver by Newton steps on the exact tail probability
  (regularized incomplete beta function).
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

ALPHA = 0.05
# Lower-tail standard normal quantile at ALPHA / 2.
Z_LOWER = -1.959963984540054
GRID_STEP = 0.01


def _beta_fraction(a: float, b: float, x: float, max_terms: int = 500, eps: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, max_terms + 1):
        m2 = 2 * m
        for num in (m * (b - m) * x / ((a - 1 + m2) * (a + m2)),
                    -(a + m) * (a + b + m) * x / ((a + m2) * (a + 1 + m2))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
        if abs(d * c - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularized incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def upper_tail(t: float, df: float) -> float:
    """P(T > t) for t ≥ 0 under Student's t with ``df`` degrees of freedom."""
    return 0.5 * regularized_beta(df / 2, 0.5, df / (df + t * t))


def _density(t: float, df: float) -> float:
    log_c = (math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi))
    return math.exp(log_c - (df + 1) / 2 * math.log1p(t * t / df))


def t_quantile_exact(df: float, alpha: float = ALPHA) -> float:
    """Two-sided critical value: Newton steps on the exact tail from Hill's start."""
    q = hill_t_quantile(df, alpha)
    for _ in range(8):
        step = (upper_tail(q, df) - alpha / 2) / _density(q, df)
        q += step
        if abs(step) < 1e-10 * q:
            break
    return q


def hill_t_quantile(df: float, alpha: float = ALPHA) -> float:
    """Hill's approximation in plain Python (same formula as :func:`with_t_critical`)."""
    if abs(df - 1) < 1e-12:
        return -math.tan((alpha + 1) * math.pi / 2)
    if abs(df - 2) < 1e-12:
        return math.sqrt(2 / (alpha * (2 - alpha)) - 2)
    a = 1 / (df - 0.5)
    b = 48 / (a * a)
    c = ((20700 * a / b - 98) * a - 16) * a + 96.36
    d = ((94.5 / (b + c) - 3) / b + 1) * math.sqrt(a * math.pi / 2) * df
    y = (d * alpha) ** (2 / df)
    if y > 0.05 + a:
        x = Z_LOWER
        y = x * x
        if df < 5:
            c += 0.3 * (df - 4.5) * (x + 0.6)
        c = (((0.05 * d * x - 5) * x - 7) * x - 2) * x + b + c
        y = (((((0.4 * y + 6.3) * y + 36) * y + 94.5) / c - y - 3) / b + 1) * x
        y = math.expm1(a * y * y)
    else:
        y = (((1 / (((df + 6) / (df * y) - 0.089 * d - 0.822) * (df + 2) * 3) + 0.5 / (df + 4)) * y - 1)
             * (df + 1) / (df + 2) + 1 / y)
    return math.sqrt(df * y)


@lru_cache(maxsize=1)
def small_df_grid() -> tuple[float, ...]:
    """Exact critical values at df = 1 + k·0.01, k = 0..100."""
    return tuple(t_quantile_exact(1 + k * GRID_STEP) for k in range(101))


def with_t_critical(df: DataFrame, dof: str, out: str) -> DataFrame:
    """Adds ``out``: the two-sided 5 % critical value of Student's t at ``dof``.

    Null for df below 1 or null. The terms of Hill's formula are added as
    columns one step at a time, so each is computed once per row rather than
    inlined into every place that uses it.
    """
    n = F.col(dof)
    tmp = [f"__{out}_{k}" for k in ("a", "b", "c", "d", "y", "c2")]
    a, b, c, d, y0, c2 = (F.col(t) for t in tmp)
    x = F.lit(Z_LOWER)
    xx = F.lit(Z_LOWER * Z_LOWER)
    staged = (df.withColumn(tmp[0], F.lit(1.0) / (n - F.lit(0.5)))
              .withColumn(tmp[1], F.lit(48.0) / (a * a)))
    staged = staged.withColumn(
        tmp[2], ((F.lit(20700.0) * a / b - F.lit(98.0)) * a - F.lit(16.0)) * a + F.lit(96.36))
    staged = staged.withColumn(
        tmp[3], ((F.lit(94.5) / (b + c) - F.lit(3.0)) / b + F.lit(1.0)) * F.sqrt(a * F.lit(math.pi / 2)) * n)
    staged = staged.withColumn(tmp[4], F.pow(d * F.lit(ALPHA), F.lit(2.0) / n))
    c1 = F.when(n < 5, c + F.lit(0.3) * (n - F.lit(4.5)) * (x + F.lit(0.6))).otherwise(c)
    staged = staged.withColumn(
        tmp[5], (((F.lit(0.05) * d * x - F.lit(5.0)) * x - F.lit(7.0)) * x - F.lit(2.0)) * x + b + c1)
    y1 = (((((F.lit(0.4) * xx + F.lit(6.3)) * xx + F.lit(36.0)) * xx + F.lit(94.5)) / c2
           - xx - F.lit(3.0)) / b + F.lit(1.0)) * x
    normal_branch = F.expm1(a * y1 * y1)
    tail_branch = (((F.lit(1.0) / (((n + F.lit(6.0)) / (n * y0) - F.lit(0.089) * d - F.lit(0.822))
                                   * (n + F.lit(2.0)) * F.lit(3.0)) + F.lit(0.5) / (n + F.lit(4.0)))
                    * y0 - F.lit(1.0)) * (n + F.lit(1.0)) / (n + F.lit(2.0)) + F.lit(1.0) / y0)
    hill = F.sqrt(n * F.when(y0 > F.lit(0.05) + a, normal_branch).otherwise(tail_branch))

    grid = small_df_grid()
    arr = F.array(*[F.lit(v) for v in grid])
    pos = (n - F.lit(1.0)) / F.lit(GRID_STEP)
    k = F.least(F.floor(pos), F.lit(99.0)).cast("int")
    lo = F.element_at(arr, k + 1)
    hi = F.element_at(arr, k + 2)
    interp = lo + (hi - lo) * (pos - k)
    value = (F.when(n.isNull() | F.isnan(n) | (n < 1), F.lit(None).cast("double"))
             .when(n < 2, interp).otherwise(hill))
    return staged.withColumn(out, value).drop(*tmp)


def with_welch(df: DataFrame, n1: str, m1: str, v1: str, n2: str, m2: str, v2: str,
               t_out: str = "t_stat", df_out: str = "welch_df") -> DataFrame:
    """Adds the Welch t statistic (sample 2 minus sample 1) and Satterthwaite df.

    Both null when a side has fewer than 2 values or the standard error is 0.
    """
    s1, s2 = f"__{t_out}_s1", f"__{t_out}_s2"
    staged = (df.withColumn(s1, F.col(v1) / F.col(n1)).withColumn(s2, F.col(v2) / F.col(n2)))
    se2 = F.col(s1) + F.col(s2)
    ok = ((F.col(n1) >= 2) & (F.col(n2) >= 2) & F.col(v1).isNotNull() & F.col(v2).isNotNull()
          & (se2 > 0))
    staged = staged.withColumn(t_out, F.when(ok, (F.col(m2) - F.col(m1)) / F.sqrt(se2)))
    staged = staged.withColumn(df_out, F.when(ok, se2 * se2 / (F.col(s1) * F.col(s1) / (F.col(n1) - 1)
                                                               + F.col(s2) * F.col(s2) / (F.col(n2) - 1))))
    return staged.drop(s1, s2)


def two_sided_tail(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(|T| ≥ |t|) under Student's t, by the same fraction as :func:`regularized_beta` for whole arrays."""
    a, b, x = df / 2, np.full(len(df), 0.5), df / (df + t * t)
    mirrored = x >= (a + 1) / (a + b + 2)
    a, b, x = np.where(mirrored, b, a), np.where(mirrored, a, b), np.where(mirrored, t * t / (df + t * t), x)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    c, d = np.ones(len(x)), 1 / (1 - (a + b) * x / (a + 1))
    value = d.copy()
    for m in range(1, 500):
        for term in (m * (b - m) * x / ((a - 1 + 2 * m) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 1 + 2 * m))):
            d, c = 1 / (1 + term * d), 1 + term / c
            value *= d * c
        if np.all(np.abs(d * c - 1) < 1e-15):
            break
    return np.where(mirrored, 1 - front * value, front * value).clip(0, 1)


@F.pandas_udf(DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic; Spark has no function for this tail."""
    return pd.Series(two_sided_tail(t.to_numpy(), df.to_numpy()))
