"""Distributions and outliers of a numeric column.

Quantiles follow one convention throughout: the value at position
``(n - 1) * p`` of the sorted non-null values, linearly interpolated between
neighbours (computed exactly by :func:`loanscope.functions.stats.exact_quantiles`).
Global statistics are one-row aggregates; where they are joined back to the
rows they are broadcast, having exactly one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.stats import exact_quantiles

DESCRIBE_COLUMNS = ("count", "mean", "std", "min", "q1", "median", "q3", "max")
APPROX_ACCURACY = 10_000


def to_long(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot numeric ``cols`` to ``(by..., name, value DOUBLE)``; NaN becomes null."""
    entries = []
    for c in cols:
        v = F.col(c).cast("double")
        entries.append(F.struct(F.lit(c).alias(name), F.when(~F.isnan(v), v).alias(value)))
    return df.select(*by, F.inline(F.array(*entries)))


def describe_long(long_df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of ``value`` per ``by`` group.

    Groups whose values are all null get a row with count 0 and null statistics.
    """
    by = list(by)
    # All statistics come out of the quantile pass; groups whose values are
    # all null are added back with a zero count.
    extra = {
        "mean": F.avg("_v"),
        "std": F.stddev_samp("_v"),
        "min": F.min("_v"),
        "max": F.max("_v"),
    }
    q = exact_quantiles(long_df, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=by, count_name="count", extra_aggs=extra, keep_empty_groups=bool(by))
    return q.select(*by, F.col("count").cast("bigint").alias("count"), *[F.col(c) for c in DESCRIBE_COLUMNS if c != "count"])


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, count, mean, std, min, q1, median, q3, max)`` for each column."""
    return describe_long(to_long(df, cols), ["column"])


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width counts over [min, max]: ``(bin, lower, upper, n)``, empty bins included.

    Bin b (1-based) covers [lower, upper); the last bin also holds the maximum.
    A constant column spans value - 0.5 to value + 0.5. No rows for no values.
    """
    spark = df.sparkSession
    v = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    rng = v.agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx")).where(F.col("_mn").isNotNull())
    lo = F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn"))
    hi = F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx"))
    rng = rng.select(lo.alias("_lo"), hi.alias("_hi"), ((hi - lo) / bins).alias("_step"))
    edge = lambda i: F.when(i >= bins, F.col("_hi")).otherwise(i.cast("double") * F.col("_step") + F.col("_lo"))
    raw = F.floor((F.col("_x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Correct floating-point misplacement against the exact edges.
    idx = F.when(F.col("_x") < edge(raw), raw - 1).otherwise(raw)
    idx = F.when((idx < bins - 1) & (F.col("_x") >= edge(idx + 1)), idx + 1).otherwise(idx)
    counts = v.crossJoin(F.broadcast(rng)).groupBy((idx + 1).alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = grid.join(counts, on="bin", how="left")
    return out.select(
        "bin",
        edge(F.col("bin") - 1).alias("lower"),
        edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth: ``(point, x, density)``.

    h = sample std * n^(-1/5); x_j spans [min, max] in ``points`` steps; the
    density is the mean of the standard normal kernel over the values,
    divided by h. No rows when the standard deviation is 0 or undefined.
    The grid (``points`` rows) is broadcast against the values, and the sum
    per point is combined map-side.
    """
    spark = df.sparkSession
    v = df.select(F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    stats = v.agg(
        F.count("_x").alias("_n"),
        F.stddev_samp("_x").alias("_sd"),
        F.min("_x").alias("_mn"),
        F.max("_x").alias("_mx"),
    ).where(F.col("_sd").isNotNull() & (F.col("_sd") > 0))
    h = F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    denom = max(points - 1, 1)
    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).crossJoin(F.broadcast(stats))
    grid = grid.select(
        "point",
        (F.col("_mn") + F.col("point") * (F.col("_mx") - F.col("_mn")) / denom).alias("x"),
        h.alias("_h"),
        F.col("_n"),
    )
    z = (F.col("x") - F.col("_x")) / F.col("_h")
    kernel = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    sums = v.crossJoin(F.broadcast(grid)).groupBy("point", "x", "_h", "_n").agg(F.sum(kernel).alias("_s"))
    return sums.select("point", "x", (F.col("_s") / (F.col("_n") * F.col("_h"))).alias("density"))


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``k`` IQR and the number of points beyond them.

    ``whisker_low`` is the smallest value at or above q1 - k IQR,
    ``whisker_high`` the largest at or below q3 + k IQR; ``n_fliers`` counts
    values strictly outside those fences. One row per ``by`` group.
    """
    by = list(by)
    v = df.select(*by, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    q = exact_quantiles(v, "_x", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=by, count_name="n")
    iqr = F.col("q3") - F.col("q1")
    q = q.select(*by, "n", "q1", "median", "q3", (F.col("q1") - k * iqr).alias("_lf"), (F.col("q3") + k * iqr).alias("_hf"))
    joined = v.join(q, on=by, how="inner") if by else v.crossJoin(F.broadcast(q))
    agg = joined.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= F.col("_hf"), F.col("_x"))).alias("whisker_high"),
        F.count_if((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_hf"))).alias("n_fliers"),
    )
    return agg


def _tag_sides(df: DataFrame, col: str, bounds: DataFrame, keep: Sequence[str]) -> DataFrame:
    joined = df.crossJoin(F.broadcast(bounds))
    x = F.col(col)
    side = F.when(x < F.col("lower_bound"), F.lit("low")).when(x > F.col("upper_bound"), F.lit("high"))
    tagged = joined.select(*keep, side.alias("side"), "lower_bound", "upper_bound")
    return tagged.where(F.col("side").isNotNull())


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row ``(lower_bound, upper_bound)`` = quartiles -/+ k IQR; no row for no values."""
    q = exact_quantiles(df, col, [0.25, 0.75], ["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select((F.col("q1") - k * iqr).alias("lower_bound"), (F.col("q3") + k * iqr).alias("upper_bound"))


def outliers_iqr(df: DataFrame, col: str, keep: Sequence[str] | None = None, k: float = 1.5) -> DataFrame:
    """Rows strictly outside [q1 - k IQR, q3 + k IQR], tagged ``side`` low/high, bounds repeated."""
    keep = list(keep) if keep is not None else df.columns
    return _tag_sides(df, col, iqr_bounds(df, col, k), keep)


def zscore_bounds(df: DataFrame, col: str, threshold: float = 3.0) -> DataFrame:
    """One row ``(lower_bound, upper_bound)`` = mean -/+ t * sample std, when std > 0."""
    s = df.agg(F.avg(col).alias("_m"), F.stddev_samp(col).alias("_sd")).where(F.col("_sd") > 0)
    return s.select(
        (F.col("_m") - threshold * F.col("_sd")).alias("lower_bound"),
        (F.col("_m") + threshold * F.col("_sd")).alias("upper_bound"),
    )


def outliers_zscore(df: DataFrame, col: str, keep: Sequence[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """Rows strictly beyond mean -/+ t sample standard deviations; none when std is 0 or undefined."""
    keep = list(keep) if keep is not None else df.columns
    return _tag_sides(df, col, zscore_bounds(df, col, threshold), keep)


def outlier_summary(outliers: DataFrame, col: str) -> DataFrame:
    """Per side present: ``n`` and the describe statistics of ``col``."""
    d = describe_long(outliers.select("side", F.col(col).cast("double").alias("value")), ["side"])
    return d.select("side", F.col("count").alias("n"), *[c for c in DESCRIBE_COLUMNS if c != "count"])


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``(p, value)`` from a mergeable sketch; rank error at most n / accuracy."""
    ap = df.agg(F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("_ap")).where(
        F.col("_ap").isNotNull()
    )
    entries = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("_ap")[i].alias("value")) for i, p in enumerate(probs)])
    return ap.select(F.inline(entries))


def approx_outliers_iqr(df: DataFrame, col: str, keep: Sequence[str] | None = None, k: float = 1.5, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """IQR outliers with sketch quartiles, for portfolios where exact quantiles cost too much."""
    keep = list(keep) if keep is not None else df.columns
    ap = df.agg(F.percentile_approx(F.col(col).cast("double"), [0.25, 0.75], accuracy).alias("_q")).where(
        F.col("_q").isNotNull()
    )
    iqr = F.col("_q")[1] - F.col("_q")[0]
    bounds = ap.select((F.col("_q")[0] - k * iqr).alias("lower_bound"), (F.col("_q")[1] + k * iqr).alias("upper_bound"))
    return _tag_sides(df, col, bounds, keep)
