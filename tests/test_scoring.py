import pytest
from pyspark.sql import functions as F

from loanscope.operators import scoring
from loanscope.operators.cleaning import REQUIRED_LEDGER_COLUMNS, check_required_columns, coerce_ledger, coercion_report

LEDGER_SCHEMA = (
    "row_seq bigint, source_file string, credito string, categoriaProductoCrediticio string, "
    "fechaDesembolso string, fechaEsperadaPago string, fechaPagoRecibido string, fechaRegistro string, "
    "fechaTRansaccion string, reglaCobranza string, cuotaEsperada string, totalTrans string, "
    "saldoCapitalActual string, totalDesembolso string, cobranzaTrans string"
)


def ledger_row(seq, credito, cat, due, paid, amount_due, paid_amt, balance, principal, collection, wb="w1.xlsx"):
    return (seq, wb, credito, cat, None, due, paid, None, None, None, amount_due, paid_amt, balance, principal, collection)


# Worked ledger, made up for the test: grace boundary, unpaid rows, junk cells, zero denominators,
# sheet order against date order, and rows of other categories.
WORKED = [
    ledger_row(1, "A", "MOTOS", "2024-01-10", "2024-01-15", "100", "100", "900", None, "0"),
    ledger_row(2, "A", "MOTOS", "2024-02-10", "2024-02-15 00:00:01", "100", "50", "800", "1000", "5"),
    ledger_row(3, "A", "MOTOS", "2024-03-10", None, "100", "abc", None, "2000", None),
    ledger_row(4, "B", "MOTOS", "2024-01-10", "2024-01-05", "100", "120", "0", "500", "-3"),
    ledger_row(5, "C", "MOTOS", "junk", "2024-01-20", "0", "30", "400", "0", "0"),
    ledger_row(6, "D", "MOTOS", "2024-02-10", "2024-03-20", "200", "100", "500", "600", "10"),
    ledger_row(7, "D", "MOTOS", "2024-01-10", "2024-02-20", "200", "0", "600", "600", "10"),
    ledger_row(8, "E", "motos", "2024-01-10", "2024-06-01", "100", "0", "100", "100", "9"),
    ledger_row(9, "A", "CONSUMO", "2024-04-10", "2024-06-01", "100", "0", "1", "1", "9"),
]


@pytest.fixture
def worked(spark):
    return spark.createDataFrame(WORKED, LEDGER_SCHEMA)


def as_dict(df, key="credito"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_components_worked_case(worked):
    c = as_dict(scoring.risk_components(worked))
    assert set(c) == {"A", "B", "C", "D"}
    assert c["A"]["late_payment_ratio"] == pytest.approx(1 / 3)
    assert c["A"]["payment_coverage_ratio"] == pytest.approx(0.5)
    assert c["A"]["outstanding_balance_ratio"] == pytest.approx(0.8)
    assert c["A"]["collection_activity_count"] == 1
    assert (c["B"]["late_payment_ratio"], c["B"]["payment_coverage_ratio"], c["B"]["outstanding_balance_ratio"], c["B"]["collection_activity_count"]) == (0.0, pytest.approx(1.2), 0.0, 0)
    assert (c["C"]["late_payment_ratio"], c["C"]["payment_coverage_ratio"], c["C"]["outstanding_balance_ratio"]) == (0.0, 1.0, 0.0)
    assert c["D"]["late_payment_ratio"] == 1.0
    assert c["D"]["payment_coverage_ratio"] == pytest.approx(0.25)
    assert c["D"]["outstanding_balance_ratio"] == pytest.approx(1.0)
    assert c["D"]["collection_activity_count"] == 2


def test_scores_worked_case(worked):
    s = as_dict(scoring.risk_scores(worked))
    assert s["A"]["risk_score"] == pytest.approx(0.588070, abs=1e-6)
    assert s["B"]["risk_score"] == pytest.approx(0.0, abs=1e-12)
    assert s["C"]["risk_score"] == pytest.approx(0.084211, abs=1e-6)
    assert s["D"]["risk_score"] == pytest.approx(1.0)


@pytest.mark.parametrize("loan", ["A", "B", "C", "D"])
def test_single_loan_portfolio_scores_coverage_weight(worked, loan):
    s = scoring.risk_scores(worked.where(F.col("credito") == loan)).collect()
    assert len(s) == 1 and s[0]["risk_score"] == pytest.approx(0.4)


def test_missing_columns_are_all_named(worked):
    with pytest.raises(ValueError) as err:
        scoring.risk_scores(worked.drop("reglaCobranza", "fechaTRansaccion"))
    assert "reglaCobranza" in str(err.value) and "fechaTRansaccion" in str(err.value)


def test_case_matters_for_required_columns(spark, worked):
    renamed = worked.withColumnRenamed("fechaTRansaccion", "fechaTransaccion")
    report = {r["column"]: r["present"] for r in check_required_columns(spark, renamed).collect()}
    assert len(report) == 13 and report["fechaTRansaccion"] is False and report["credito"] is True


def test_no_category_rows_is_refused(worked):
    with pytest.raises(ValueError):
        scoring.risk_scores(worked.where(F.col("categoriaProductoCrediticio") != "MOTOS"))


def test_null_loan_id_scores_as_one_loan(spark):
    rows = [
        ledger_row(1, None, "MOTOS", "2024-01-10", "2024-02-10", "100", "100", "10", "100", "1"),
        ledger_row(2, None, "MOTOS", "2024-02-10", "2024-02-10", "100", "100", "5", "100", "0"),
        ledger_row(3, "X", "MOTOS", "2024-02-10", "2024-02-10", "100", "50", "5", "100", "0"),
    ]
    c = scoring.risk_components(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()
    nulls = [r for r in c if r["credito"] is None]
    assert len(c) == 2 and len(nulls) == 1
    assert nulls[0]["late_payment_ratio"] == 0.5 and nulls[0]["outstanding_balance_ratio"] == pytest.approx(0.05)


def test_longer_grace_never_raises_lateness(worked):
    prev = None
    for g in (0, 1, 5, 10, 40, 60):
        c = {r["credito"]: r["late_payment_ratio"] for r in scoring.risk_components(worked, grace_days=g).collect()}
        if prev:
            assert all(c[k] <= prev[k] for k in c)
        prev = c


def test_grace_sensitivity_is_monotone(worked):
    rows = sorted(scoring.grace_sensitivity(worked).collect(), key=lambda r: r["grace_days"])
    assert [r["grace_days"] for r in rows] == list(range(31))
    assert all(a["late_rows"] >= b["late_rows"] for a, b in zip(rows, rows[1:]))
    assert all(a["mean_late_ratio"] >= b["mean_late_ratio"] for a, b in zip(rows, rows[1:]))
    assert rows[5]["late_rows"] == 3


def test_per_group_scoring_matches_separate_runs(worked):
    two = worked.withColumn("source_file", F.when(F.col("credito").isin("A", "B"), "w1.xlsx").otherwise("w2.xlsx"))
    together = {(r["source_file"], r["credito"]): r["risk_score"] for r in scoring.risk_scores(two, by=["source_file"]).collect()}
    for wb in ("w1.xlsx", "w2.xlsx"):
        alone = scoring.risk_scores(two.where(F.col("source_file") == wb)).collect()
        for r in alone:
            assert together[(wb, r["credito"])] == pytest.approx(r["risk_score"])


def test_scenarios_reproduce_default_and_zero_weights(spark, worked):
    scen = spark.createDataFrame(
        [(1, "base", 5, 0.4, 0.4, 0.2, 0.0), (2, "cero", 0, 0.0, 0.0, 0.0, 0.0), (3, "larga", 30, 1.0, 0.5, 0.5, 0.5)],
        "escenario_id bigint, nombre string, diasGracia int, pesoMora double, pesoCobertura double, pesoSaldo double, pesoCobranza double",
    )
    out = scoring.scenario_scores(worked, scen).collect()
    base = {r["credito"]: r["risk_score"] for r in scoring.risk_scores(worked).collect()}
    for r in out:
        if r["escenario_id"] == 1:
            assert r["risk_score"] == pytest.approx(base[r["credito"]])
        elif r["escenario_id"] == 2:
            assert r["risk_score"] == 0.0
        else:
            assert 0.0 <= r["risk_score"] <= 2.5


def test_coercion_report_counts_sum_to_rows(worked):
    rep = coercion_report(worked).collect()
    assert len(rep) == 10
    for r in rep:
        assert r["n_null"] + r["n_bad"] + r["n_valid"] == len(WORKED)
    by = {r["column"]: r for r in rep}
    assert by["fechaEsperadaPago"]["n_bad"] == 1 and by["totalTrans"]["n_bad"] == 1


def test_coerce_ledger_keeps_wall_time(worked):
    typed = coerce_ledger(worked)
    assert dict(typed.dtypes)["fechaPagoRecibido"] == "timestamp_ntz"
    r = typed.where("row_seq = 2").collect()[0]
    assert r["fechaPagoRecibido"].strftime("%Y-%m-%d %H:%M:%S") == "2024-02-15 00:00:01"
    assert r["cuotaEsperada"] == 100.0 and typed.where("row_seq = 3").collect()[0]["totalTrans"] is None


def test_required_column_list_is_complete():
    assert len(REQUIRED_LEDGER_COLUMNS) == 13
