"""Fixed histogram bins for change coefficients.

100 edges from -80 to 128, evenly spaced and rounded to two decimals, give
101 bins closed on the right: (-inf, e0], (e0, e1], ..., (e98, e99],
(e99, +inf]. Bin numbers come from arithmetic on the value plus a one-step
correction against the rounded edges (rounding moves an edge by at most
0.005, far less than a bin's width of about 2.1), so binning is a few native
expressions per value instead of a search over all edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOW, HIGH, N_EDGES = -80.0, 128.0, 100
WIDTH = (HIGH - LOW) / (N_EDGES - 1)


def edges(low: float = LOW, high: float = HIGH, n_edges: int = N_EDGES) -> list[float]:
    """Edge i = round(low + i·(high-low)/(n_edges-1), 2)."""
    return [round(low + i * (high - low) / (n_edges - 1), 2) for i in range(n_edges)]


EDGES = edges()


def _fmt(v: float) -> str:
    if v == float("inf"):
        return "inf"
    if v == float("-inf"):
        return "-inf"
    return repr(float(v))


def labels() -> list[str]:
    """'(lo, hi]' per bin, bounds in shortest decimal form."""
    bounds = [float("-inf"), *EDGES, float("inf")]
    return [f"({_fmt(bounds[k])}, {_fmt(bounds[k + 1])}]" for k in range(N_EDGES + 1)]


def bin_of(x: Column) -> Column:
    """Bin number 0..100 of a value; callers drop null, NaN, 0 and -inf first."""
    arr = F.array(*[F.lit(e) for e in EDGES])
    guess = F.least(F.greatest(F.ceil((x - F.lit(LOW)) / F.lit(WIDTH)), F.lit(1)),
                    F.lit(N_EDGES - 1)).cast("int")
    below = F.element_at(arr, guess)        # e_(guess-1)
    upper = F.element_at(arr, guess + 1)    # e_guess
    inner = (F.when(x <= below, guess - 1).when(x > upper, guess + 1).otherwise(guess))
    return (F.when(x <= F.lit(EDGES[0]), F.lit(0))
            .when(x > F.lit(EDGES[-1]), F.lit(N_EDGES))
            .otherwise(inner)).cast("int")


def bins_table(spark: SparkSession) -> DataFrame:
    """The 101 bins with their labels (a fixed, tiny table)."""
    labs = F.array(*[F.lit(x) for x in labels()])
    return spark.range(N_EDGES + 1).select(F.col("id").cast("int").alias("bin"),
                                           F.element_at(labs, F.col("id").cast("int") + 1).alias("label"))
