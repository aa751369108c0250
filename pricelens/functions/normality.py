"""The Anderson-Darling test for normal values of unknown mean and variance.

It compares the sorted values with the normal curve that has their mean and
variance. The factor for short series and the p-values are those of D'Agostino and
Stephens, "Goodness-of-Fit Techniques" (1986), table 4.9, made for eight values or more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Fewest values that the test can judge.
LEAST_VALUES = 8
# Chebyshev fit of ln(erfc(u)) + u² - ln(t) in t = 1 / (1 + u / 2), from the constant term up; relative error of erfc below 1.2e-7.
ERFC_FIT = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
            0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def varies(values: str) -> Column:
    """Whether an array's values differ by more than rounding; null without values."""
    low, high = F.array_min(values), F.array_max(values)
    return high - low > F.lit(1e-9) * F.greatest(F.abs(low), F.abs(high))


def log_upper_tail(z: np.ndarray) -> np.ndarray:
    """ln P(Z > z) of a standard normal Z for z ≥ 0."""
    u = z / math.sqrt(2)
    t = 1 / (1 + u / 2)
    fit = np.full(len(t), ERFC_FIT[-1])
    for c in reversed(ERFC_FIT[:-1]):
        fit = c + t * fit
    return np.log(t / 2) - u * u + fit


@F.pandas_udf(DoubleType())
def distance_from_normal(values: pd.Series, mean: pd.Series, deviation: pd.Series) -> pd.Series:
    """The unadjusted statistic of each series, all values of a batch at once; Spark evaluates functions on array items one by one."""
    series = [np.empty(0) if v is None else v for v in values]
    n = np.array([len(v) for v in series])
    row = np.repeat(np.arange(len(n)), n)
    x = np.concatenate([np.empty(0), *series])
    with np.errstate(all="ignore"):
        z = (x[np.lexsort((x, row))] - mean.to_numpy(float)[row]) / deviation.to_numpy(float)[row]
        tail = log_upper_tail(np.abs(z))
        other = np.log1p(-np.exp(tail))
        # The i-th value from below weighs 2i + 1 towards the lower tail, and the rest of 2n towards the upper one.
        lower = 2.0 * (np.arange(len(x)) - (np.cumsum(n) - n)[row]) + 1
        upper = 2.0 * n[row] - lower
        terms = np.where(z < 0, lower * tail + upper * other, lower * other + upper * tail)
        return pd.Series(-n - np.bincount(row, terms, len(n)) / n)


def with_anderson_darling(df: DataFrame, values: str, mean: str, deviation: str, statistic: str, p_value: str) -> DataFrame:
    """Adds the test's ``statistic`` (adjusted for length) and ``p_value``.

    ``values`` is an array without nulls; ``mean`` and sample ``deviation`` are
    theirs. Both results are null for fewer than eight values and for constant ones.
    """
    n = F.size(values).cast("double")
    testable = (n >= LEAST_VALUES) & varies(values)
    distance = distance_from_normal(F.when(testable, F.col(values)), F.col(mean), F.col(deviation))
    staged = df.withColumn(statistic, F.when(testable, distance * (F.lit(1.0) + F.lit(0.75) / n + F.lit(2.25) / (n * n))))
    a = F.col(statistic)
    p = (F.when(a >= 0.6, F.exp(F.lit(1.2937) - F.lit(5.709) * a + F.lit(0.0186) * a * a))
         .when(a >= 0.34, F.exp(F.lit(0.9177) - F.lit(4.279) * a - F.lit(1.38) * a * a))
         .when(a >= 0.2, F.lit(1.0) - F.exp(F.lit(-8.318) + F.lit(42.796) * a - F.lit(59.938) * a * a))
         .when(a.isNotNull(), F.lit(1.0) - F.exp(F.lit(-13.436) + F.lit(101.14) * a - F.lit(223.73) * a * a)))
    # The fit for large statistics turns upwards again past 153, where nothing is left of the p-value.
    return staged.withColumn(p_value, F.when(a > 150, F.lit(0.0)).otherwise(p))
