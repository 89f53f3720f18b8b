"""Statistical building blocks expressed as Spark columns and aggregates.

* :func:`exact_quantiles` computes interpolated quantiles (position
  ``(n - 1) * p`` of the sorted values) per group from counts alone: rows are
  counted by distinct value, distinct values by coarse cell, and only the
  cells that hold a wanted position are looked into.
* :func:`digamma_int` evaluates the digamma function at positive integers.
* :func:`chi2_sf` and :func:`f_sf` give p-values through the regularised
  gamma and beta functions of commons-math3, which ships with Spark; they are
  meant for aggregated rows (one per test), never for row-level data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Splits a double so that its 11 leading bits remain (Veltkamp's constant for 53 - 11 bits).
CELL_SPLIT = 2.0**42 + 1.0


def value_cell(v: Column) -> Column:
    """``v`` rounded to 11 significant bits: equal or greater for greater values."""
    scaled = v * F.lit(CELL_SPLIT)
    return F.when(F.abs(v) < 1e290, scaled - (scaled - v)).otherwise(v)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    count_name: str = "n",
    extra_aggs: dict | None = None,
    keep_empty_groups: bool = False,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``by`` group.

    Returns one row per group with at least one non-null value: the ``by``
    columns, ``count_name`` (non-null count), one column per probability and
    the ``extra_aggs`` (name → aggregate over ``_v``, the non-null values).
    Nulls and NaN are skipped; groups with no value are dropped unless
    ``keep_empty_groups`` (count 0, null quantiles).

    Rows are shuffled only as counts of distinct values, so neither a large
    group nor a frequent value meets in one task. A group has at most a few
    ten thousand cells; one cell's distinct values are sorted, never collected.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    if len(names) != len(probs):
        raise ValueError("one name per probability is required")
    probs = [float(p) for p in probs]
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")

    v = F.col(value).cast("double")
    every = df.select(*by, F.when(~F.isnan(v), v).alias("_v"))
    stats = every.groupBy(*by).agg(F.count("_v").alias(count_name), *[agg.alias(name) for name, agg in (extra_aggs or {}).items()])
    if not keep_empty_groups:
        stats = stats.where(F.col(count_name) > 0)

    counts = every.where(F.col("_v").isNotNull()).groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_cell", value_cell(F.col("_v")))
    group = Window.partitionBy(*by)
    before = group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.groupBy(*by, "_cell").agg(F.sum("_c").alias("_m"))
    cells = cells.select(*by, "_cell", "_m", F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_start"), F.sum("_m").over(group).alias("_n"))
    position = lambda p: (F.col("_n") - 1).cast("double") * F.lit(p)
    ranks = F.array(*[f(position(p)).cast("bigint") for p in probs for f in (F.floor, F.ceil)])
    holds = lambda start, size: F.exists("_ranks", lambda r: (r >= start) & (r < start + size))
    wanted = cells.withColumn("_ranks", ranks).where(holds(F.col("_start"), F.col("_m"))).drop("_m")

    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"w.{c}")) for c in [*by, "_cell"]]
    inside = counts.alias("c").join(wanted.alias("w"), same).select(*[F.col(f"c.{c}") for c in [*by, "_cell", "_v", "_c"]], "_start", "_n", "_ranks")
    within = Window.partitionBy(*by, "_cell").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("_first", F.col("_start") + F.coalesce(F.sum("_c").over(within), F.lit(0)))
    at = lambda i: F.max(F.when((F.col("_ranks")[i] >= F.col("_first")) & (F.col("_ranks")[i] < F.col("_first") + F.col("_c")), F.col("_v")))
    found = inside.groupBy(*by).agg(F.max("_n").alias("_n"), *[at(i).alias(f"_r{i}") for i in range(2 * len(probs))])
    low, high = (lambda i: F.col(f"_r{2 * i}")), (lambda i: F.col(f"_r{2 * i + 1}"))
    quantiles = [(low(i) + (position(p) - F.floor(position(p))) * (high(i) - low(i))).alias(name) for i, (p, name) in enumerate(zip(probs, names))]
    found = found.select(*[F.col(c).alias(f"_by_{c}") for c in by], *quantiles)
    how = "left" if keep_empty_groups else "inner"
    if not by:
        return stats.join(found, how=how)
    return stats.join(found, [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by], how).drop(*[f"_by_{c}" for c in by])


# Digamma at 1..9 from psi(1) = -Euler-Mascheroni constant and psi(n + 1) = psi(n) + 1/n.
_EULER_GAMMA = 0.5772156649015329
_PSI_SMALL = []
_acc = -_EULER_GAMMA
for _n in range(1, 10):
    _PSI_SMALL.append(_acc)
    _acc += 1.0 / _n


def digamma_int(n: Column) -> Column:
    """Digamma of a positive integer column (double precision).

    Values 1..9 come from the harmonic recurrence; larger values from the
    asymptotic series, accurate to ~1e-13 there.
    """
    x = n.cast("double")
    table = F.array(*[F.lit(v) for v in _PSI_SMALL])
    inv2 = 1.0 / (x * x)
    series = (
        F.log(x)
        - 0.5 / x
        - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    )
    return F.when(x < 10, F.element_at(table, n.cast("int"))).otherwise(series)


def digamma_scalar(n: int) -> float:
    """Python twin of :func:`digamma_int`, for tests and small constants."""
    if n < 10:
        return _PSI_SMALL[n - 1]
    x = float(n)
    inv2 = 1.0 / (x * x)
    return (
        math.log(x)
        - 0.5 / x
        - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    )


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma Q(a, x) (commons-math3)."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        a.cast("double"),
        x.cast("double"),
    ).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta I_x(a, b) (commons-math3)."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def chi2_sf(statistic: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, statistic/2)."""
    return regularized_gamma_q(dof.cast("double") / 2.0, statistic / 2.0)


def f_sf(statistic: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution: I_x(d2/2, d1/2) at x = d2 / (d2 + d1 F)."""
    d1d = d1.cast("double")
    d2d = d2.cast("double")
    x = d2d / (d2d + d1d * statistic)
    return regularized_beta(x, d2d / 2.0, d1d / 2.0)
