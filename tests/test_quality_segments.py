import random

import pytest

from pyspark.sql import functions as F

from loanscope.operators import quality
from loanscope.operators import register as reg
from loanscope.operators import segments as seg

REG_SCHEMA = "numeroCredito string, source_file string, fechaNacimiento string, region string, hijos int, casa boolean"
# Made-up register rows: a repeated row, a repeated key, padded ids, missing values.
REG_ROWS = [
    ("A", "w1", "1990-06-15", "North", 1, True),
    ("A", "w1", "1990-06-15", "North", 1, True),
    ("B", "w1", "2000-01-01", "North", 2, False),
    ("C", "w2", None, "O'Higgins", None, None),
    ("Z", "w2", "2003-01-01", None, 2, True),
    ("A ", "w2", "1990-06-15", "north", 1, True),
    (None, "w2", "bad", "South", 0, False),
]


@pytest.fixture
def loans(spark):
    return spark.createDataFrame(REG_ROWS, REG_SCHEMA)


def test_ages(spark):
    df = spark.createDataFrame(REG_ROWS[:5], REG_SCHEMA)
    ages = {r["numeroCredito"]: r["age"] for r in reg.derive_age(df, as_of="2025-01-01 00:00:00").collect()}
    assert ages == {"A": 34, "B": 25, "C": 29, "Z": 22}


def test_ages_all_invalid(spark):
    df = spark.createDataFrame([("A", "w", "junk", "x", 1, True)], REG_SCHEMA)
    assert reg.derive_age(df, as_of="2025-01-01 00:00:00").collect()[0]["age"] is None


def test_duplicates(loans):
    assert quality.duplicate_count(loans).collect()[0][0] == 1
    assert quality.duplicate_count(loans, ["numeroCredito"]).collect()[0][0] == 1
    three = loans.unionByName(loans.limit(1))
    assert quality.duplicate_count(three).collect()[0][0] >= 1


def test_whole_rows_are_compared_by_a_short_digest(spark):
    # Made-up rows that differ only in where a value stands or whether it is there.
    rows = [("a", None, "b", 0.0), ("a", "b", None, 0.0), ("a", "", "b", 0.0), ("a", None, "b", -0.0), ("a1:b", None, None, 0.0), ("a", "1:b", None, None)]
    df = spark.createDataFrame([(*r, [r[0]]) for r in rows], "a string, b string, c string, d double, e array<string>")
    count = quality.duplicate_count(df)
    assert count.collect()[0][0] == 1
    exchanged = [line for line in count._jdf.queryExecution().toString().splitlines() if "hashpartitioning" in line]
    assert exchanged and not any(f"{c}#" in line for line in exchanged for c in "abcd")


def test_profile_keeps_no_copy_of_a_row_per_column(spark):
    df = spark.createDataFrame([(0.0, b"a", [1, None]), (-0.0, b"b", [None, 1]), (None, b"a", None)], "x double, y binary, z array<int>")
    profile = quality.column_profile(df)
    assert sorted(tuple(r)[::2] for r in profile.collect()) == [("x", 1, pytest.approx(100 / 3)), ("y", 2, 0.0), ("z", 2, pytest.approx(100 / 3))]
    assert "Expand" not in profile._jdf.queryExecution().toString()
    assert [tuple(r)[2:] for r in quality.column_profile(df.limit(0)).collect()] == [(0, 0, None)] * 3


def test_missing_values_ranked(loans):
    rows = quality.missing_values(loans).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    by = {r["column"]: r for r in rows}
    assert by["hijos"]["n_missing"] == 1 and by["hijos"]["pct_missing"] == pytest.approx(100 / 7)
    assert "source_file" not in by


def test_profile_and_top_values(loans):
    prof = {r["column"]: r for r in quality.column_profile(loans).collect()}
    assert prof["region"]["n_distinct"] == 4 and prof["numeroCredito"]["n_distinct"] == 5
    assert prof["casa"]["type"] == "boolean" and prof["hijos"]["type"] == "int"
    top = [r for r in quality.top_values(loans).collect() if r["column"] == "region"]
    assert [(r["rank"], r["value"], r["n"]) for r in sorted(top, key=lambda r: r["rank"])][:2] == [(1, "North", 3), (2, "O'Higgins", 1)]


def test_approx_distinct_exact_for_small(loans):
    approx = {r["column"]: r["n_distinct_approx"] for r in quality.approx_distinct_profile(loans).collect()}
    exact = {r["column"]: r["n_distinct"] for r in quality.column_profile(loans).collect()}
    assert approx == exact


def test_key_conflicts(spark):
    rows = [("A", "w1", 1), ("A", "w1", 1), ("B", "w1", 1), ("B", "w2", 2), (None, "w1", 1), (None, "w1", 2)]
    df = spark.createDataFrame(rows, "numeroCredito string, source_file string, v int")
    got = [tuple(r) for r in quality.key_conflicts(df, "numeroCredito").collect()]
    assert got == [("B", 2, 2, 2)]


def test_join_keeps_repeats_and_exact_text(spark, loans):
    scores = spark.createDataFrame(
        [("A", 0.5, 0.1, 1.0, 0.2, 1), ("B", 0.7, 0.2, 0.9, 0.3, 0), ("Q", 0.1, 0.0, 1.0, 0.0, 0), (None, 0.2, 0.0, 1.0, 0.0, 0)],
        "credito string, risk_score double, late_payment_ratio double, payment_coverage_ratio double, outstanding_balance_ratio double, collection_activity_count bigint",
    )
    joined = reg.attach_scores(loans, scores)
    assert sorted(r["numeroCredito"] for r in joined.collect()) == ["A", "A", "B"]
    assert sorted(str(r["credito"]) for r in reg.unmatched_scores(scores, loans).collect()) == ["None", "Q"]
    assert sorted(str(r["numeroCredito"]) for r in reg.unscored_rows(loans, scores).collect()) == ["A ", "C", "None", "Z"]


def test_segment_levels_read_in_column_type(loans):
    def ids(constraints):
        return sorted(str(r["numeroCredito"]) for r in seg.filter_segment(loans, constraints).collect())

    assert ids([seg.Constraint("hijos", ["2"])]) == ["B", "Z"]
    assert ids([seg.Constraint("casa", ["false"])]) == ["B", "None"]
    assert ids([seg.Constraint("region", ["North"])]) == ["A", "A", "B"]
    assert ids([seg.Constraint("region", [])]) == ids([]) == ids([seg.Constraint(None, ["x"])])
    assert len(ids([])) == len(REG_ROWS)
    assert ids([seg.Constraint("region", ["nowhere"])]) == []
    assert ids([seg.Constraint("hijos", None, 3, 1)]) == []
    assert ids([seg.Constraint("hijos", None, 1, None)]) == ["A", "A", "A ", "B", "Z"]


def test_segment_performance_populations(spark, loans):
    scores = spark.createDataFrame(
        [("A", 0.5, 0.1, 1.0, 0.2, 1), ("B", 0.7, 0.2, 0.9, 0.3, 0), ("Q", 0.0, 0.0, 1.0, 0.0, 0)],
        "credito string, risk_score double, late_payment_ratio double, payment_coverage_ratio double, outstanding_balance_ratio double, collection_activity_count bigint",
    )
    scored = reg.attach_scores(loans, scores)
    perf = {r["metric"]: r for r in seg.segment_performance(scored, scores, [seg.Constraint("region", ["North"])]).collect()}
    assert perf["risk_score"]["n_segment"] == 3
    assert perf["risk_score"]["segment_avg"] == pytest.approx((0.5 + 0.5 + 0.7) / 3)
    assert perf["risk_score"]["overall_avg"] == pytest.approx(0.4)
    assert seg.segment_performance(scored, scores, [seg.Constraint("region", ["nowhere"])]).count() == 0
    batch = seg.batch_segment_performance(scored, scores, {1: seg.Segment([seg.Constraint("region", ["North"])]), 2: seg.Segment([seg.Constraint("region", ["x"])])})
    assert {r["segment_id"] for r in batch.collect()} == {1}


def test_positions_within_split_groups(spark):
    from loanscope.operators.ordering import positions_within

    # One hot group holding most rows, spread over many range partitions.
    rows = [("hot", f"v{i:05d}") for i in range(3000)] + [("cold", f"w{i}") for i in range(7)] + [(None, "z"), (None, "a")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = positions_within(df, ["g"], ["v"], out="pos", partitions=13).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["v"], r["pos"]))
    for g, items in by.items():
        items.sort()
        assert [p for _, p in items] == list(range(1, len(items) + 1))
    assert len(got) == len(rows)


def test_batch_segments_against_pandas(spark, sf001):
    import pandas as pd

    from loanscope.plans.common import scored_register_full, scores
    from loanscope.sources.tables import read_table

    scored = scored_register_full(spark, sf001)
    pdf = scored.toPandas()
    overall = scores(spark, sf001).toPandas()
    defs = read_table(spark, sf001, "segmentos").toPandas()
    got = {(r["segment_id"], r["metric"]): r for r in seg.batch_segment_performance(scored, scores(spark, sf001), read_table(spark, sf001, "segmentos")).collect()}
    for sid, rows in defs.groupby("segment_id"):
        mask = pd.Series(True, index=pdf.index)
        for _, c in rows.iterrows():
            if c["variable"] is None:
                continue
            col = pdf[c["variable"]]
            if c["niveles"] is not None and len(c["niveles"]) > 0:
                if c["variable"] in ("licenciaConduccion", "clienteNuevo"):
                    allowed = [v == "true" for v in c["niveles"]]
                    m = col.isin(allowed) & col.notna()
                elif c["variable"] in ("personasACargo", "plazoMeses", "age", "puntajeBuro", "cilindraje"):
                    m = col.isin([int(v) for v in c["niveles"]])
                else:
                    m = col.isin(list(c["niveles"]))
                mask &= m.fillna(False).astype(bool)
            if c["minimo"] is not None and not pd.isna(c["minimo"]):
                mask &= (col >= c["minimo"]).fillna(False)
            if c["maximo"] is not None and not pd.isna(c["maximo"]):
                mask &= (col <= c["maximo"]).fillna(False)
        members = pdf[mask]
        if len(members) == 0:
            assert not any(k[0] == sid for k in got)
            continue
        for m in ("risk_score", "late_payment_ratio", "payment_coverage_ratio", "outstanding_balance_ratio", "collection_activity_count"):
            r = got[(sid, m)]
            assert r["n_segment"] == len(members)
            assert r["segment_avg"] == pytest.approx(members[m].astype(float).mean(), rel=1e-9)
            assert r["overall_avg"] == pytest.approx(overall[m].astype(float).mean(), rel=1e-9)


def test_many_segments_need_no_larger_plan(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([1.0, -0.0, 2.5, None]), rng.choice([True, False, None]), rng.randint(18, 60), rng.random()) for _ in range(300)]
    columns = "grp string, size double, flag boolean, age int, risk_score double"
    scored = spark.createDataFrame(rows, columns)

    def constraint():
        kind = rng.randint(0, 6)
        low, high = rng.choice([None, rng.randint(15, 60)]), rng.choice([None, rng.randint(15, 60)])
        return [
            seg.Constraint("grp", rng.sample(["a", "b", "x"], rng.randint(0, 2))), seg.Constraint("size", ["0", "2.50"]), seg.Constraint("flag", ["true"]),
            seg.Constraint("age", None, low, high), seg.Constraint("age", [str(a) for a in range(20, 50)], low, high), seg.Constraint(None), seg.Constraint("elsewhere" if rng.random() < 0.1 else "grp"),
        ][kind]

    lines = set()
    for n in (4, 1500):
        segments = {i: seg.Segment([constraint() for _ in range(rng.randint(0, 3))]) for i in range(n)}
        totals = seg.segment_totals(scored, seg.segment_definitions(spark, segments), {"n": F.lit(1), "score": F.col("risk_score")})
        lines.add(totals._jdf.queryExecution().optimizedPlan().toString().count("\n"))
        found = {r["segment_id"]: (r["n"], r["score"]) for r in totals.collect()}
        for i, s in segments.items():
            inside = [r for r in rows if all(_meets(dict(zip(("grp", "size", "flag", "age"), r)), c) for c in s.constraints)]
            assert (i in found) == bool(inside)
            if inside:
                assert found[i] == (len(inside), pytest.approx(sum(r[4] for r in inside)))
    assert len(lines) == 1


def _meets(row, c):
    if c.variable is None:
        return True
    if c.variable not in row:
        return False
    value = row[c.variable]
    read = {"grp": str, "size": float, "flag": lambda x: x == "true", "age": int}[c.variable]
    if c.levels and value not in [read(x) for x in c.levels]:
        return False
    return (c.minimum is None or (value is not None and value >= c.minimum)) and (c.maximum is None or (value is not None and value <= c.maximum))


def test_wide_feature_preparation(spark):
    from loanscope.operators import features as feat

    df = spark.createDataFrame(
        [(1, 1.0, "b", True), (2, None, "a", None), (3, 3.0, None, False), (4, 10.0, "b", True), (5, 2.0, "a", True)],
        "id int, x double, t string, flag boolean",
    )
    med = {r["id"]: r["x"] for r in feat.impute_median(df, ["x"]).collect()}
    assert med[2] == 2.5 and med[1] == 1.0
    mode = {r["id"]: r["t"] for r in feat.impute_mode(df, ["t"]).collect()}
    assert mode[3] == "a"
    codes = {r["id"]: r["t"] for r in feat.ordinal_encode(df, ["t"]).collect()}
    assert codes == {1: 1, 2: 0, 3: None, 4: 1, 5: 0}
    binned = {r["id"]: r["x_binned"] for r in feat.quantile_bin(df.where("x IS NOT NULL"), "x", 2).collect()}
    assert binned == {1: 0, 3: 1, 4: 1, 5: 0}
    ranker = {r["feature"]: (r["n_distinct"], r["is_discrete"]) for r in feat.classify_features(df, ["x", "t", "flag"]).collect()}
    assert ranker == {"x": (5, True), "t": (3, True), "flag": (3, True)}
    insights = {r["feature"]: r["n_distinct"] for r in feat.classify_features(df, ["x", "t", "flag"], mode="insights").collect()}
    assert insights == {"x": 5, "t": 2, "flag": 2}


def test_age_at_midnight_in_a_zone_with_a_changed_offset(spark):
    df = spark.createDataFrame([("1992-05-03",), ("1992-05-02",)], "fechaNacimiento string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        days = [r[0] for r in df.select(F.round(reg.fractional_age(df, "2025-07-01 00:00:00") * 365.25)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [12112, 12113]
