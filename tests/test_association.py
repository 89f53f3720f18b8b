import pytest
from pyspark.sql import functions as F

from loanscope.functions.stats import digamma_int, digamma_scalar
from loanscope.operators import association as assoc
from helpers import approx_equal_rows


def cells(spark, table):
    rows = []
    for li, row in enumerate(table):
        for b, n in enumerate(row):
            rows += [("f", f"L{li}", b)] * n
    return spark.createDataFrame(rows, "feature string, level string, score_bin int")


@pytest.fixture
def features(spark):
    return spark.createDataFrame([("f",)], "feature string")


def test_contingency_zero_cells(spark, features):
    df = cells(spark, [[3, 0], [0, 2]])
    ct = {(r["level"], r["score_bin"]): r["n"] for r in assoc.contingency_table(df, features).collect()}
    assert ct == {("L0", 0): 3, ("L0", 1): 0, ("L1", 0): 0, ("L1", 1): 2}


def test_small_tables_give_no_test(spark, features):
    df = cells(spark, [[3, 4]])
    assert assoc.chi_square_with_shape(assoc.contingency_table(df, features)).count() == 0


def test_anova(spark, features):
    groups = [[1, 2, 3], [2, 3, 4], [6, 7, 8], [100]]
    rows = [("f", f"g{i}", float(v)) for i, g in enumerate(groups) for v in g]
    df = spark.createDataFrame(rows, "feature string, level string, risk_score double")
    r = assoc.anova_oneway(df, features).collect()[0]
    assert (r["df_between"], r["df_within"]) == (2, 6)
    assert r["statistic"] == pytest.approx(21.0)
    assert r["p_value"] == pytest.approx(0.001953125, rel=1e-9)


def test_anova_zero_within_variance(spark, features):
    rows = [("f", "a", 1.0), ("f", "a", 1.0), ("f", "b", 2.0), ("f", "b", 2.0)]
    r = assoc.anova_oneway(spark.createDataFrame(rows, "feature string, level string, risk_score double"), features).collect()[0]
    assert r["statistic"] == float("inf") and r["p_value"] == 0.0
    same = [("f", "a", 1.0), ("f", "a", 1.0), ("f", "b", 1.0), ("f", "b", 1.0)]
    r = assoc.anova_oneway(spark.createDataFrame(same, "feature string, level string, risk_score double"), features).collect()[0]
    assert r["statistic"] is None and r["p_value"] is None


def test_correlation_and_trend(spark):
    rows = [("f", "numeric", float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])]
    rows += [("const", "numeric", 1.0, float(y)) for y in [2, 4, 5, 4, 5]]
    df = spark.createDataFrame(rows, "feature string, kind string, value_num double, risk_score double")
    ranking = assoc.correlation_ranking(df).collect()
    assert [r["feature"] for r in ranking] == ["f"]
    assert ranking[0]["pearson"] == pytest.approx(0.774597, abs=1e-6)
    trend = sorted(assoc.linear_trend(df, df.select("feature").where("feature = 'f'").distinct()).collect(), key=lambda r: r["point"])
    assert len(trend) == 100 and trend[0]["slope"] == pytest.approx(0.6) and trend[0]["intercept"] == pytest.approx(2.2)
    assert trend[0]["x"] == 1.0 and trend[-1]["x"] == pytest.approx(5.0)
    assert trend[0]["ci_low"] < trend[0]["fit"] < trend[0]["ci_high"]


def test_digamma(spark):
    vals = [1, 2, 3, 9, 10, 11, 50, 1000, 123456]
    got = spark.createDataFrame([(v,) for v in vals], "n long").select(digamma_int(F.col("n")).alias("d")).collect()
    expected = [digamma_scalar(v) for v in vals]
    assert [r["d"] for r in got] == pytest.approx(expected, rel=1e-12)
    # psi(n) = -gamma + H(n-1) checked directly for a mid-size argument
    assert digamma_scalar(20) == pytest.approx(-0.5772156649015329 + sum(1.0 / k for k in range(1, 20)), rel=1e-13)


def test_one_table_of_cells_gives_all_tests(spark, sf001):
    from loanscope.operators import features as feat
    from loanscope.plans import features as jobs

    prepared = jobs.prepare(spark, sf001)
    binned = feat.with_score_bin(prepared.filled, prepared.scored.select("risk_score"))
    table = jobs.insight_cells(prepared)
    tested = feat.test_features(feat.feature_kinds(binned))
    assert {tuple(r) for r in feat.feature_kinds(table).collect()} == {tuple(r) for r in feat.feature_kinds(binned).collect()}
    for rows, merged in [
        (assoc.correlation_ranking(binned), assoc.cell_correlations(table)),
        (assoc.anova_oneway(binned, tested), assoc.cell_anova(table, tested)),
        (assoc.contingency_table(binned, tested), assoc.cell_contingency(table, tested)),
    ]:
        assert rows.columns == merged.columns
        want, got = (sorted(map(tuple, x.collect()), key=repr) for x in (rows, merged))
        assert approx_equal_rows(want, got, rel=1e-9)
        assert want


def test_cells_of_constant_values(spark, features):
    rows = [("f", "numeric", x, None, str(x), b, y) for x, b, y in [(0.1, 0, 0.3)] * 7 + [(0.1, 1, 0.7)] * 3]
    table = assoc.feature_cells(spark.createDataFrame(rows, "feature string, kind string, value_num double, value_text string, level string, score_bin int, risk_score double"))
    assert assoc.cell_correlations(table).count() == 0
    groups = table.withColumn("level", F.concat("level", F.col("score_bin").cast("string")))
    assert assoc.cell_anova(groups, features).select("statistic", "p_value").collect() == [(float("inf"), 0.0)]
