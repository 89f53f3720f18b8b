import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanscope.functions import stats
from loanscope.functions.stats import exact_quantiles
from loanscope.operators import distribution as dist
from loanscope.operators import features as feat

VALUES = [-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 40.0, None]


@pytest.fixture
def column(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "id long, x double")


def test_describe(column):
    r = dist.describe_numeric(column, ["x"]).collect()[0]
    assert r["count"] == 10 and r["mean"] == pytest.approx(5.6)
    assert r["std"] == pytest.approx(14.492910, abs=1e-6)
    assert (r["q1"], r["median"], r["q3"]) == (pytest.approx(2.25), pytest.approx(4.5), pytest.approx(6.75))
    assert (r["min"], r["max"]) == (-20.0, 40.0)


def test_histogram(column):
    h = {r["bin"]: r for r in dist.histogram(column, "x", 20).collect()}
    assert len(h) == 20 and sum(r["n"] for r in h.values()) == 10
    assert {b: r["n"] for b, r in h.items() if r["n"]} == {1: 1, 8: 3, 9: 3, 10: 2, 20: 1}
    assert h[1]["lower"] == -20.0 and h[20]["upper"] == 40.0


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = sorted(dist.histogram(df, "x", 20).collect(), key=lambda r: r["bin"])
    assert h[0]["lower"] == 2.5 and h[-1]["upper"] == 3.5 and sum(r["n"] for r in h) == 2


def test_density(column):
    d = sorted(dist.kernel_density(column, "x", 200).collect(), key=lambda r: r["point"])
    assert len(d) == 200 and d[0]["x"] == -20.0 and d[-1]["x"] == pytest.approx(40.0)
    assert d[0]["density"] == pytest.approx(0.005517, abs=1e-6)
    xs = np.array([r["x"] for r in d])
    assert np.trapezoid([r["density"] for r in d], xs) == pytest.approx(0.95, abs=0.1)


def test_density_needs_spread(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert dist.kernel_density(df, "x").count() == 0


def test_box_and_iqr(column):
    b = dist.box_stats(column, "x").collect()[0]
    assert (b["whisker_low"], b["whisker_high"], b["n_fliers"]) == (1.0, 8.0, 2)
    out = {r["x"]: r for r in dist.outliers_iqr(column, "x").collect()}
    assert set(out) == {-20.0, 40.0} and out[-20.0]["side"] == "low" and out[40.0]["side"] == "high"
    assert out[40.0]["lower_bound"] == pytest.approx(-4.5) and out[40.0]["upper_bound"] == pytest.approx(13.5)


def test_iqr_zero_flags_everything_but_q1(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 1.0, 1.0, 1.0, 2.0]], "x double")
    assert [r["x"] for r in dist.outliers_iqr(df, "x").collect()] == [2.0]


def test_zscore(column):
    assert dist.outliers_zscore(column, "x", threshold=3.0).count() == 0
    two = dist.outliers_zscore(column, "x", threshold=2.0).collect()
    assert [(r["x"], r["side"]) for r in two] == [(40.0, "high")]
    assert two[0]["lower_bound"] == pytest.approx(-23.385820, abs=1e-6) and two[0]["upper_bound"] == pytest.approx(34.585820, abs=1e-6)
    b = dist.zscore_bounds(column, "x", 3.0).collect()[0]
    assert (b[0], b[1]) == (pytest.approx(-37.878730, abs=1e-6), pytest.approx(49.078730, abs=1e-6))


def test_zscore_degenerate(spark):
    one = spark.createDataFrame([(0.1,)], "x double")
    same = spark.createDataFrame([(0.1,), (0.1,), (0.1,)], "x double")
    assert dist.outliers_zscore(one, "x").count() == 0 and dist.outliers_zscore(same, "x").count() == 0


def test_empty_input_has_no_outliers_or_bounds(spark):
    empty = spark.createDataFrame([], "x double")
    assert dist.outliers_iqr(empty, "x").count() == 0 and dist.iqr_bounds(empty, "x").count() == 0


def test_quantile_bins(spark, column):
    binned = feat.with_score_bin(column.where("x IS NOT NULL"), column, score="x", bins=4)
    assert [r["score_bin"] for r in binned.orderBy("x").collect()] == [0, 0, 0, 1, 1, 2, 2, 3, 3, 3]
    ties = spark.createDataFrame([(float(v),) for v in [0, 0, 0, 0, 0, 0, 1, 2, 3]], "x double")
    got = [r["score_bin"] for r in feat.with_score_bin(ties, ties, score="x", bins=4).orderBy("x").collect()]
    assert got == [0] * 6 + [1] * 3


def test_quantile_bins_refuse_constant(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    with pytest.raises(Exception):
        feat.with_score_bin(df, df, score="x").collect()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=3000), np.repeat(0.5, 500), rng.integers(0, 5, 200).astype(float)])
    groups = rng.integers(0, 3, len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double")
    probs = [0.0, 0.01, 0.25, 1 / 3, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df.repartition(7), "v", probs, by=["g"]).collect()}
    for g in range(3):
        expect = np.quantile(vals[groups == g], probs)
        assert [got[g][f"q{i}"] for i in range(len(probs))] == pytest.approx(list(expect), rel=1e-12, abs=1e-12)
        assert got[g]["n"] == int((groups == g).sum())


def test_exact_quantiles_with_many_ties(spark):
    """Four tenths of 150,000 values are equal; the rest spans many magnitudes and both signs."""
    rng = np.random.default_rng(4)
    vals = np.concatenate([np.zeros(60_000), rng.normal(size=60_000) * 10.0 ** rng.integers(-8, 9, 60_000), 1e9 + rng.random(30_000)])
    df = spark.createDataFrame(pd.DataFrame({"v": rng.permutation(vals)}))
    probs = [0.0, 0.1, 0.25, 0.4, 0.5, 0.75, 0.9, 0.999, 1.0]
    got = exact_quantiles(df, "v", probs).first()
    assert [got[f"q{i}"] for i in range(len(probs))] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12, abs=1e-12)


def test_value_cells_keep_order(spark):
    rng = np.random.default_rng(5)
    vals = np.sort(np.concatenate([rng.normal(size=5000), 2.0 ** np.arange(-20, 20), np.nextafter(2.0 ** np.arange(-20, 20), 0), [np.inf, -np.inf, 1e300]]))
    cells = [r[0] for r in spark.createDataFrame(pd.DataFrame({"v": vals})).coalesce(1).select(stats.value_cell(F.col("v"))).collect()]
    assert cells == sorted(cells)
