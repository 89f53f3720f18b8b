"""Property checks: invariants that hold for any input, on generated ledgers."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanscope.functions.parsing import parse_amount, parse_date
from loanscope.operators import distribution as dist
from loanscope.operators import scoring

from test_scoring import LEDGER_SCHEMA, ledger_row


def random_ledger(seed, n=400, hot_share=1 / 3):
    """A made-up ledger where one loan holds about ``hot_share`` of the lines."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        loan = "HOT" if rng.random() < hot_share else f"L{rng.integers(0, 40)}"
        due = pd.Timestamp("2024-01-01") + pd.Timedelta(days=int(rng.integers(0, 300)))
        paid = None if rng.random() < 0.1 else due + pd.Timedelta(seconds=int(rng.integers(-5 * 86400, 20 * 86400)))
        cat = "MOTOS" if rng.random() < 0.9 else "CONSUMO"
        junk = rng.random() < 0.05
        rows.append(
            ledger_row(
                int(rng.integers(1, 10_000)),
                loan if rng.random() > 0.01 else None,
                cat,
                "junk" if junk else due.strftime("%Y-%m-%d"),
                None if paid is None else paid.strftime("%Y-%m-%d %H:%M:%S"),
                str(int(rng.integers(0, 500))),
                "abc" if junk else str(int(rng.integers(0, 600))),
                None if rng.random() < 0.2 else str(int(rng.integers(0, 10_000))),
                None if rng.random() < 0.2 else str(int(rng.integers(0, 10_000))),
                str(int(rng.integers(-2, 3))),
            )
        )
    return rows


def pandas_components(rows, grace=5):
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in LEDGER_SCHEMA.split(", ")])
    df = df[df["categoriaProductoCrediticio"] == "MOTOS"]
    due = pd.to_datetime(df["fechaEsperadaPago"], format="%Y-%m-%d", errors="coerce")
    paid = pd.to_datetime(df["fechaPagoRecibido"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    num = lambda c: pd.to_numeric(df[c].where(df[c].fillna("").str.fullmatch(r"-?\d+(\.\d+)?")), errors="coerce")
    work = pd.DataFrame({
        "credito": df["credito"].fillna("__null__"), "seq": df["row_seq"], "due": due,
        "late": (paid > due + pd.Timedelta(days=grace)).astype(int),
        "pd": num("totalTrans").fillna(0), "du": num("cuotaEsperada").fillna(0),
        "bal": num("saldoCapitalActual"), "pri": num("totalDesembolso"), "col": (num("cobranzaTrans") > 0).astype(int),
    })
    out = {}
    for k, g in work.groupby("credito"):
        g = g.sort_values("seq", kind="stable")
        n_due = g["due"].notna().sum()
        late = g["late"].sum() / n_due if n_due else 0.0
        cov = g["pd"].sum() / g["du"].sum() if g["du"].sum() != 0 else 1.0
        b, p = g["bal"].dropna(), g["pri"].dropna()
        bal = b.iloc[-1] / p.iloc[0] if len(b) and len(p) and p.iloc[0] != 0 else 0.0
        out[None if k == "__null__" else k] = (late, cov, bal, int(g["col"].sum()))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_hot_loan_components_match_pandas(spark, seed):
    rows = random_ledger(seed)
    # Equal row_seq must mean equal rows: make sheet positions unique.
    rows = [(i,) + r[1:] for i, r in enumerate(rows)]
    expected = pandas_components(rows)
    df = spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(7)
    got = {r["credito"]: (r["late_payment_ratio"], r["payment_coverage_ratio"], r["outstanding_balance_ratio"], r["collection_activity_count"]) for r in scoring.risk_components(df).collect()}
    assert set(got) == set(expected)
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-12, abs=1e-12)


def test_scores_survive_repartitioning_and_stay_in_range(spark):
    rows = [(i,) + r[1:] for i, r in enumerate(random_ledger(3))]
    df = spark.createDataFrame(rows, LEDGER_SCHEMA)
    a = {r["credito"]: r["risk_score"] for r in scoring.risk_scores(df).collect()}
    b = {r["credito"]: r["risk_score"] for r in scoring.risk_scores(df.repartition(11, "row_seq")).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)
    assert all(0.0 <= v <= 1.0 + 1e-12 for v in a.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_histogram_counts_sum_to_n(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = dist.histogram(df, "x", 20).collect()
    assert len(rows) == 20 and sum(r["n"] for r in rows) == len(values)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text(alphabet="0123456789-/: .aN", max_size=20))
def test_parsers_never_fail(spark, text):
    row = spark.createDataFrame([(text,)], "s string").select(parse_date("s").alias("d"), parse_amount("s").alias("a")).collect()[0]
    if row["a"] is not None:
        assert float(text) == row["a"]
