import pandas as pd
import pytest

from loanscope.operators import distribution as dist
from loanscope.operators import scoring
from loanscope.plans import monitoring
from loanscope.plans.common import ledger, scores
from loanscope.sources.tables import read_table


def test_workbook_summary_against_pandas(spark, sf001):
    s = scores(spark, sf001).toPandas()
    high = {r["credito"] for r in dist.outliers_iqr(scores(spark, sf001), "risk_score", keep=["credito"]).collect() if r["side"] == "high"}
    lines = scoring.filter_category(ledger(spark, sf001)).select("source_file", "credito").distinct().toPandas()
    merged = lines.merge(s, on="credito", how="inner")
    got = {r["source_file"]: r for r in monitoring.workbook_score_summary(spark, sf001).collect()}
    for wb, g in merged.groupby("source_file"):
        r = got[wb]
        assert r["n_loans"] == len(g)
        assert r["mean_risk_score"] == pytest.approx(g["risk_score"].mean(), rel=1e-12)
        assert r["n_high"] == int(g["credito"].isin(high).sum())


def test_scenario_rank_stability_against_pandas(spark, sf001):
    led = ledger(spark, sf001)
    sc = scoring.scenario_scores(led, read_table(spark, sf001, "escenarios")).toPandas()
    base = scoring.risk_scores(led).toPandas()[["credito", "risk_score"]].rename(columns={"risk_score": "base"})
    got = {r["escenario_id"]: r["spearman"] for r in monitoring.scenario_rank_stability(spark, sf001).collect()}
    for sid, g in sc.groupby("escenario_id"):
        m = g.merge(base, on="credito")
        a, b = m["risk_score"].rank(method="average"), m["base"].rank(method="average")
        expected = a.corr(b) if a.std() > 0 and b.std() > 0 else None
        if expected is None or pd.isna(expected):
            assert got[sid] is None
        else:
            assert got[sid] == pytest.approx(expected, rel=1e-9)


def test_segment_tests_against_pandas(spark, sf001):
    import math

    from loanscope.operators import segments as seg
    from loanscope.plans.common import scored_register_full

    scored = scored_register_full(spark, sf001)
    pdf = scored.toPandas()
    segments = {1: seg.Segment([]), 2: seg.Segment([seg.Constraint("ocupacion", ["DOMICILIARIO"])]), 3: seg.Segment([seg.Constraint("age", None, 18, 29)])}
    got = {r["segment_id"]: r for r in seg.batch_segment_tests(scored, segments).collect()}
    assert got[1]["t_statistic"] is None and got[1]["n_rest"] == 0
    for sid, mask in ((2, pdf["ocupacion"] == "DOMICILIARIO"), (3, (pdf["age"] >= 18) & (pdf["age"] <= 29))):
        a, b = pdf.loc[mask, "risk_score"], pdf.loc[~mask, "risk_score"]
        va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
        t = (a.mean() - b.mean()) / math.sqrt(va + vb)
        df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
        assert got[sid]["t_statistic"] == pytest.approx(t, rel=1e-9)
        assert got[sid]["df"] == pytest.approx(df, rel=1e-9)
        assert 0.0 <= got[sid]["p_value"] <= 1.0


def test_welch_p_value_known_case(spark):
    from loanscope.operators import segments as seg

    # t = 2.0 with 10 degrees of freedom has a two-sided p-value of 0.07338803...
    rows = [("in", v) for v in [0.0] * 1] + [("out", 0.0)]
    df = spark.createDataFrame(rows, "g string, risk_score double")
    assert seg.batch_segment_tests(df, {1: seg.Segment([seg.Constraint("g", ["in"])])}).collect()[0]["p_value"] is None
    from loanscope.functions.stats import regularized_beta
    from pyspark.sql import functions as F

    p = spark.range(1).select(regularized_beta(F.lit(10.0 / 14.0), F.lit(5.0), F.lit(0.5)).alias("p")).collect()[0]["p"]
    assert p == pytest.approx(0.0733880347707, rel=1e-9)


def test_workbook_drift_shares(spark, sf001):
    rows = monitoring.workbook_drift(spark, sf001).collect()
    by_wb = {}
    for r in rows:
        by_wb.setdefault(r["source_file"], 0.0)
        by_wb[r["source_file"]] += r["share"]
    assert all(v == pytest.approx(1.0) for v in by_wb.values())
    assert {r["score_bin"] for r in rows} == {0, 1, 2}
