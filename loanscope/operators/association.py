"""Association between register features and the risk score.

All statistics run on the filled long table ``(feature, value_num,
value_text, level, risk_score, score_bin, ...)``: one grouped aggregation per
statistic, whatever the number of features. Group sizes per level and
contingency cells are small aggregated tables; p-values are evaluated on
those aggregated rows only.

Where several statistics are wanted, :func:`feature_cells` reads the rows once and
keeps counts and moments of the score per feature, value and score bin.
:func:`cell_correlations`, :func:`cell_anova` and :func:`cell_contingency` merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.stats import chi2_sf, f_sf
from loanscope.operators.distribution import box_stats
from loanscope.operators.scoring import COMPONENTS

TREND_POINTS = 100
Z_95 = 1.96


def feature_cells(filled: DataFrame, target: str = "risk_score", bin_col: str = "score_bin") -> DataFrame:
    """One pass over the rows: ``(feature, kind, value_num, value_text, level, score_bin, n, mean, m2)``.

    ``m2`` is the sum of squared differences of the target from its ``mean``.
    """
    keys = ["feature", "kind", "value_num", "value_text", "level", bin_col]
    return filled.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(target).alias("mean"), (F.var_pop(target) * F.count(target)).alias("m2"))


def cell_correlations(cells: DataFrame) -> DataFrame:
    """:func:`correlation_ranking` from :func:`feature_cells`."""
    num = cells.where((F.col("kind") == "numeric") & F.col("value_num").isNotNull())
    # Means are taken from the smallest value on, so a constant has no spread left by rounding.
    lows = num.groupBy("feature").agg(F.min("value_num").alias("_x"), F.min("mean").alias("_y"))
    rows = num.join(F.broadcast(lows), "feature")
    means = rows.groupBy("feature").agg(
        *[(F.min(low) + F.sum(F.col("n") * (F.col(c) - F.col(low))) / F.sum("n")).alias(f"_{c}") for c, low in (("value_num", "_x"), ("mean", "_y"))]
    )
    centred = num.join(F.broadcast(means), "feature")
    dx, dy = F.col("value_num") - F.col("_value_num"), F.col("mean") - F.col("_mean")
    sums = centred.groupBy("feature").agg(
        F.sum(F.col("n") * dx * dy).alias("xy"), F.sum(F.col("n") * dx * dx).alias("xx"), F.sum(F.col("m2") + F.col("n") * dy * dy).alias("yy")
    )
    return _rank_correlations(sums.select("feature", F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")).alias("pearson")))


def correlation_ranking(filled: DataFrame, target: str = "risk_score") -> DataFrame:
    """``(rank, feature, pearson)`` for numeric features, by |r| descending then name.

    r = covar_samp / (std_x * std_y); an undefined r (constant feature or
    target) is dropped rather than raising.
    """
    num = filled.where(F.col("kind") == "numeric")
    per = num.groupBy("feature").agg(
        F.try_divide(
            F.covar_samp("value_num", target),
            F.stddev_samp("value_num") * F.stddev_samp(target),
        ).alias("pearson")
    )
    return _rank_correlations(per)


def _rank_correlations(per: DataFrame) -> DataFrame:
    per = per.where(F.col("pearson").isNotNull() & ~F.isnan("pearson"))
    w = Window.orderBy(F.abs("pearson").desc(), F.col("feature").asc())
    return per.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "pearson")


def linear_trend(filled: DataFrame, features: DataFrame, target: str = "risk_score", points: int = TREND_POINTS) -> DataFrame:
    """Least-squares line of the target on each feature, with a 95% band on a grid.

    ``(feature, point, x, slope, intercept, fit, ci_low, ci_high)``; the band
    is fit -/+ 1.96 s sqrt(1/n + (x - mean x)^2 / Sxx), s^2 = RSS / (n - 2).
    """
    num = filled.where(F.col("kind") == "numeric").join(F.broadcast(features.select("feature")), "feature")
    y, x = F.col(target), F.col("value_num")
    fit = num.groupBy("feature").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_count(y, x).alias("_n"),
        F.regr_avgx(y, x).alias("_mx"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.min(x).alias("_lo"),
        F.max(x).alias("_hi"),
    )
    rss = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    s = F.sqrt(F.try_divide(rss, (F.col("_n") - 2).cast("double")))
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xj = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    grid = grid.withColumn("x", xj).withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
    half = Z_95 * s * F.sqrt(1.0 / F.col("_n") + (F.col("x") - F.col("_mx")) ** 2 / F.col("_sxx"))
    return grid.select(
        "feature",
        F.col("point").cast("int").alias("point"),
        "x",
        "slope",
        "intercept",
        "fit",
        (F.col("fit") - half).alias("ci_low"),
        (F.col("fit") + half).alias("ci_high"),
    )


def grouped_box_stats(filled: DataFrame, features: DataFrame, target: str = "risk_score") -> DataFrame:
    """Target box statistics per level of each feature, with ``position`` by median then level."""
    rows = filled.join(F.broadcast(features.select("feature")), "feature").select("feature", "level", target)
    stats = box_stats(rows, target, by=["feature", "level"])
    w = Window.partitionBy("feature").orderBy(F.col("median").asc(), F.col("level").asc())
    return stats.select(
        "feature",
        "level",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("n_fliers").cast("bigint").alias("n_fliers"),
    )


def contingency_table(filled: DataFrame, features: DataFrame, bin_col: str = "score_bin") -> DataFrame:
    """``(feature, level, score_bin, n)`` with zero cells for every level x bin present."""
    rows = filled.join(F.broadcast(features.select("feature")), "feature")
    return _with_empty_cells(rows.groupBy("feature", "level", bin_col).agg(F.count(F.lit(1)).alias("n")), bin_col)


def cell_contingency(cells: DataFrame, features: DataFrame, bin_col: str = "score_bin") -> DataFrame:
    """:func:`contingency_table` from :func:`feature_cells`."""
    rows = cells.join(F.broadcast(features.select("feature")), "feature")
    return _with_empty_cells(rows.groupBy("feature", "level", bin_col).agg(F.sum("n").alias("n")), bin_col)


def _with_empty_cells(counts: DataFrame, bin_col: str) -> DataFrame:
    levels = counts.select("feature", "level").distinct()
    bins = counts.select(bin_col).distinct()
    grid = levels.crossJoin(F.broadcast(bins))
    out = grid.join(counts, ["feature", "level", bin_col], "left")
    return out.select("feature", "level", F.col(bin_col).cast("int").alias(bin_col), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def chi_square_with_shape(table: DataFrame, bin_col: str = "score_bin") -> DataFrame:
    """Chi-square per feature from a zero-filled contingency table.

    ``(feature, statistic, dof, p_value, r, k, n)``; Yates-corrected when
    dof = 1; tables smaller than 2 x 2 give no row.
    """
    row_tot = table.groupBy("feature", "level").agg(F.sum("n").alias("_rt"))
    col_tot = table.groupBy("feature", bin_col).agg(F.sum("n").alias("_ct"))
    shape = table.groupBy("feature").agg(
        F.sum("n").alias("_n"),
        F.count_distinct("level").alias("_r"),
        F.count_distinct(bin_col).alias("_k"),
    )
    cells = table.join(row_tot, ["feature", "level"]).join(col_tot, ["feature", bin_col]).join(shape, "feature")
    expected = F.col("_rt").cast("double") * F.col("_ct") / F.col("_n")
    dof = (F.col("_r") - 1) * (F.col("_k") - 1)
    diff = F.abs(F.col("n") - expected)
    d = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    cells = cells.select("feature", "_r", "_k", "_n", (d * d / expected).alias("_term"))
    per = cells.groupBy("feature", "_r", "_k", "_n").agg(F.sum("_term").alias("statistic")).where((F.col("_r") >= 2) & (F.col("_k") >= 2))
    dofc = ((F.col("_r") - 1) * (F.col("_k") - 1)).cast("bigint")
    return per.select(
        "feature",
        "statistic",
        dofc.alias("dof"),
        chi2_sf(F.col("statistic"), dofc).alias("p_value"),
        F.col("_r").cast("bigint").alias("r"),
        F.col("_k").cast("bigint").alias("k"),
        F.col("_n").cast("bigint").alias("n"),
    )


def cramers_v_column(statistic, r, k, n):
    """Bias-corrected Cramer's V (Bergsma 2013) from a chi-square statistic."""
    n1 = (n - 1).cast("double")
    phi2 = F.greatest(F.lit(0.0), statistic / n.cast("double") - ((r - 1) * (k - 1)).cast("double") / n1)
    r2 = r - (r - 1) * (r - 1) / n1
    k2 = k - (k - 1) * (k - 1) / n1
    denom = F.least(r2 - 1, k2 - 1)
    zero = (n == 0) | (r == 1) | (k == 1) | (r2 < 1) | (k2 < 1)
    return F.when(zero, F.lit(0.0)).when(denom == 0, F.lit(None).cast("double")).otherwise(F.sqrt(phi2 / denom))


def cramers_v(chi: DataFrame) -> DataFrame:
    """``(feature, cramers_v)`` from :func:`chi_square_with_shape` rows."""
    return chi.select("feature", cramers_v_column(F.col("statistic"), F.col("r"), F.col("k"), F.col("n")).alias("cramers_v"))


def anova_oneway(filled: DataFrame, features: DataFrame, target: str = "risk_score") -> DataFrame:
    """One-way ANOVA of the target across levels: ``(feature, statistic, df_between, df_within, p_value)``.

    Single-row levels are dropped first; fewer than two remaining levels give
    no row. With no within-level variance the statistic is +inf (p 0) when the
    means differ, and both are null otherwise.
    """
    rows = filled.join(F.broadcast(features.select("feature")), "feature")
    lv = rows.groupBy("feature", "level").agg(
        F.count(F.lit(1)).alias("_nj"),
        F.avg(target).alias("_mj"),
        F.var_samp(target).alias("_vj"),
    )
    return _anova(lv)


def cell_anova(cells: DataFrame, features: DataFrame) -> DataFrame:
    """:func:`anova_oneway` from :func:`feature_cells`."""
    rows = cells.join(F.broadcast(features.select("feature")), "feature")
    # A level has one part per score bin.
    levels = rows.groupBy("feature", "level").agg(F.sum("n").alias("_nj"), F.min("mean").alias("_low"), F.collect_list(F.struct("n", "mean", "m2")).alias("_parts"))
    above = F.aggregate("_parts", F.lit(0.0), lambda total, p: total + p["n"] * (p["mean"] - F.col("_low")))
    levels = levels.withColumn("_mj", F.col("_low") + above / F.col("_nj"))
    squares = F.aggregate("_parts", F.lit(0.0), lambda total, p: total + p["m2"] + p["n"] * (p["mean"] - F.col("_mj")) * (p["mean"] - F.col("_mj")))
    return _anova(levels.select("feature", "level", "_nj", "_mj", F.try_divide(squares, F.col("_nj") - 1).alias("_vj")))


def _anova(levels: DataFrame) -> DataFrame:
    """ANOVA from the size, mean and variance of each level."""
    lv = levels.where(F.col("_nj") > 1)
    tot = lv.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_g"),
        F.sum("_nj").alias("_N"),
        (F.sum(F.col("_nj") * F.col("_mj")) / F.sum("_nj")).alias("_m"),
    )
    parts = lv.join(tot, "feature").groupBy("feature", "_g", "_N").agg(
        F.sum(F.col("_nj") * (F.col("_mj") - F.col("_m")) ** 2).alias("_ssb"),
        F.sum((F.col("_nj") - 1) * F.col("_vj")).alias("_ssw"),
        (F.max("_mj") - F.min("_mj")).alias("_spread"),
    ).where(F.col("_g") >= 2)
    d1 = (F.col("_g") - 1).cast("bigint")
    d2 = (F.col("_N") - F.col("_g")).cast("bigint")
    f = (F.col("_ssb") / d1) / (F.col("_ssw") / d2)
    differ = (F.col("_ssb") > 0) & (F.col("_spread") > 0)
    stat = F.when(F.col("_ssw") > 0, f).when(differ, F.lit(float("inf")))
    p = F.when(F.col("_ssw") > 0, f_sf(f, d1, d2)).when(differ, F.lit(0.0))
    return parts.select("feature", stat.alias("statistic"), d1.alias("df_between"), d2.alias("df_within"), p.alias("p_value"))


def group_tests(anova: DataFrame, chi: DataFrame) -> DataFrame:
    """``(feature, test, statistic, p_value, cramers_v)``: ANOVA rows and chi-square rows with V."""
    a = anova.select("feature", F.lit("ANOVA").alias("test"), "statistic", "p_value", F.lit(None).cast("double").alias("cramers_v"))
    c = chi.select(
        "feature",
        F.lit("Chi-Square").alias("test"),
        "statistic",
        "p_value",
        cramers_v_column(F.col("statistic"), F.col("r"), F.col("k"), F.col("n")).alias("cramers_v"),
    )
    return a.unionByName(c)


def level_means(filled: DataFrame, features: DataFrame, target: str = "risk_score") -> DataFrame:
    """Per (feature, level): row count and mean score and raw components."""
    rows = filled.join(F.broadcast(features.select("feature")), "feature")
    return rows.groupBy("feature", "level").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(target).alias(f"mean_{target}"),
        *[F.avg(c).alias(f"mean_{c}") for c in COMPONENTS],
    )
