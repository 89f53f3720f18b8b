"""Portfolio reports against plain Python over the same ledger lines."""

import itertools
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanscope.operators import applicant_model, distribution, features, scoring
from loanscope.operators.cleaning import coerce_ledger
from loanscope.operators.register_cleaning import clean_register
from loanscope.plans import portfolio, settings
from loanscope.plans.common import AS_OF, scores
from loanscope.plans.register import scored_register

from helpers import approx_equal_rows, norm, rows_of


def typed_ledger(spark, data_dir):
    """MOTOS lines with dates and amounts typed, in sheet order."""
    ledger = coerce_ledger(spark.read.parquet(f"{data_dir}/cuotas.parquet"))
    return scoring.filter_category(ledger).orderBy("row_seq").collect()


def distinct_lines(lines):
    return list({r["row_seq"]: r for r in lines}.values())


def test_arrears_match_a_plain_count(spark, sf0001):
    as_of = datetime.fromisoformat(AS_OF)
    loans = defaultdict(list)
    for r in distinct_lines(typed_ledger(spark, sf0001)):
        due = r["fechaEsperadaPago"]
        if due and due + timedelta(days=5) < as_of and r["fechaPagoRecibido"] is None and not (r["totalTrans"] or 0) > 0:
            loans[r["credito"]].append(r)
    score = {r["credito"]: r["risk_score"] for r in scores(spark, sf0001).collect()}
    expected = []
    for loan, lines in loans.items():
        oldest = min(r["fechaEsperadaPago"] for r in lines)
        expected.append((loan, len(lines), norm(sum(r["cuotaEsperada"] or 0.0 for r in lines), 4), oldest, (as_of - oldest).days, norm(score[loan], 4)))
    assert rows_of(portfolio.arrears_worklist(spark, sf0001), 4) == sorted(expected, key=repr) != []


def test_vintage_curves_match_a_plain_count(spark, sf0001):
    lines = [r for r in typed_ledger(spark, sf0001) if r["credito"] is not None]
    vintage = {}
    for r in lines:
        if r["fechaDesembolso"]:
            vintage.setdefault(r["credito"], r["fechaDesembolso"].date().replace(day=1))
    cells = defaultdict(lambda: [set(), 0, 0])
    for r in lines:
        due, paid, v = r["fechaEsperadaPago"], r["fechaPagoRecibido"], vintage.get(r["credito"])
        if due and v:
            cell = cells[v, (due.year - v.year) * 12 + due.month - v.month]
            cell[0].add(r["credito"])
            cell[1] += 1
            cell[2] += bool(paid and paid > due + timedelta(days=5))
    expected, totals = [], defaultdict(lambda: [0, 0])
    for (v, age), (loans, n_due, n_late) in sorted(cells.items()):
        totals[v][0] += n_due
        totals[v][1] += n_late
        expected.append((v, age, len(loans), n_due, n_late, norm(totals[v][1] / totals[v][0])))
    assert rows_of(portfolio.vintage_curves(spark, sf0001)) == sorted(expected, key=repr) != []


def test_stage_transitions_match_a_plain_count(spark, sf0001):
    lines = [r for r in distinct_lines(typed_ledger(spark, sf0001)) if r["credito"] and r["reglaCobranza"] and r["fechaEsperadaPago"]]
    lines.sort(key=lambda r: (r["credito"], r["fechaEsperadaPago"], r["row_seq"]))
    moves = Counter((a["reglaCobranza"], b["reglaCobranza"]) for a, b in itertools.pairwise(lines) if a["credito"] == b["credito"])
    left = Counter()
    for (stage, _), n in moves.items():
        left[stage] += n
    expected = [(a, b, n, norm(n / left[a])) for (a, b), n in moves.items()]
    assert rows_of(portfolio.collection_stage_transitions(spark, sf0001)) == sorted(expected, key=repr) != []


def test_score_history_equals_scoring_the_lines_known_at_each_month_end(spark, sf0001):
    history = portfolio.score_history(spark, sf0001).cache()
    ledger = spark.read.parquet(f"{sf0001}/cuotas.parquet")
    known = ledger.join(spark.read.parquet(f"{sf0001}/recepciones.parquet"), "row_seq")
    months = sorted(r[0] for r in history.select("month").distinct().collect())
    assert len(months) == scoring.filter_category(known).select(F.trunc("recibido_en", "month")).distinct().count()
    for i in (0, len(months) // 2, len(months) - 1):
        by_then = known.where(F.trunc("recibido_en", "month") <= F.lit(months[i]))
        expected = scoring.risk_scores(by_then)
        assert approx_equal_rows(rows_of(history.where(F.col("month") == months[i]).select(*expected.columns)), rows_of(expected), abs_=2e-6)
    by_month = {(r["month"], r["credito"]): r for r in history.collect()}
    for (month, loan), row in by_month.items():
        before = by_month.get((months[months.index(month) - 1], loan)) if month != months[0] else None
        assert row["previous_score"] == (before and before["risk_score"])


# Register rows and uploads made up for the test.
REGISTER = [
    (" 007 ", "a", "José  Peña", "1990-01-02", 1),
    ("7", "b", "JOSE PENA ", "01/02/1990", 1),
    ("8", "a", "Ana", None, 1),
    ("8", "b", "Ana", None, 2),
    ("9", "a", "Eva", "bad", 1),
    ("9", "c", "Eva", None, 5),
    ("000", "a", "Zero", None, 1),
    (None, "a", "None", None, 1),
]
UPLOADS = [("a", "2024-01-01 00:00:00"), ("b", "2024-01-01 00:00:00")]


def test_clean_register_keeps_the_latest_agreed_row(spark):
    register = spark.createDataFrame(REGISTER, "numeroCredito string, source_file string, nombreCliente string, fechaNacimiento string, personasACargo int")
    uploads = spark.createDataFrame(UPLOADS, "source_file string, at string").select("source_file", F.col("at").cast("timestamp_ntz").alias("cargado_en"))
    clean, quarantine = clean_register(register, uploads)
    born = datetime(1990, 1, 2).date()
    assert rows_of(clean) == [("7", "a", "JOSE PENA", born, 1, 2), ("9", "a", "EVA", None, 1, 2)]
    assert sorted((r["numeroCredito"] or "", r["source_file"]) for r in quarantine.collect()) == [("", "a"), ("000", "a"), ("8", "a"), ("8", "b")]
    assert {r["reason"] for r in quarantine.collect()} == {"no loan id", "conflicting rows in the latest upload"}


def test_clean_register_covers_every_row_once(spark, odd_dir):
    clean = portfolio.clean_register(spark, odd_dir)
    register = spark.read.parquet(f"{odd_dir}/creditos.parquet")
    aside = spark.read.parquet(clean.inputFiles()[0].rsplit("/", 2)[0] + "/quarantine").count()
    assert clean.agg(F.sum("n_rows")).first()[0] + aside == register.count()
    for r in clean.select("nombreCliente").where("nombreCliente IS NOT NULL").collect():
        assert r[0] == " ".join(unicodedata.normalize("NFD", r[0]).upper().split(" "))


def test_default_settings_give_the_default_jobs(spark, sf0001):
    run = settings.settings_run(spark, sf0001)
    expected = scores(spark, sf0001)
    assert rows_of(run.select("credito", "risk_score")) == rows_of(expected.select("credito", "risk_score"))
    outliers = distribution.outliers_zscore(expected, "risk_score", keep=["credito"])
    assert rows_of(run.where("side IS NOT NULL").select("credito", "side")) == rows_of(outliers.select("credito", "side"))
    listed = scored_register(spark, sf0001).select(F.col("numeroCredito").alias("credito"), "risk_score")
    bins = features.with_score_bin(listed.distinct(), listed.select("risk_score"))
    assert rows_of(run.where("score_bin IS NOT NULL").select("credito", "score_bin")) == rows_of(bins.select("credito", "score_bin"))


def test_own_settings_change_scores_sides_and_bins(spark, sf0001):
    run = settings.custom_settings_run(spark, sf0001)
    ledger = spark.read.parquet(f"{sf0001}/cuotas.parquet")
    weights = dict(zip(scoring.COMPONENTS, (0.5, 0.2, 0.2, 0.1)))
    expected = scoring.risk_scores(ledger, 10, weights)
    assert rows_of(run.select("credito", "risk_score")) == rows_of(expected.select("credito", "risk_score"))
    outliers = distribution.outliers_zscore(expected, "risk_score", keep=["credito"], threshold=2)
    assert rows_of(run.where("side IS NOT NULL").select("credito", "side")) == rows_of(outliers.select("credito", "side"))
    assert {r[0] for r in run.select("score_bin").distinct().collect()} - {None} == {0, 1, 2, 3, 4}


def test_applicant_predictions_beat_the_mean_on_unseen_loans(spark, sf001, tmp_dir):
    predicted = portfolio.applicant_risk_predictions(spark, sf001, f"{tmp_dir}/risk")
    register = spark.read.parquet(f"{sf001}/creditos.parquet")
    assert predicted.count() == register.count()
    assert predicted.where("predicted_score IS NULL OR predicted_score NOT BETWEEN 0 AND 1").isEmpty()
    error = spark.read.parquet(f"{tmp_dir}/risk/error").first()
    assert error["model_error"] <= 0.95 * error["mean_error"]
    later = applicant_model.predict(PipelineModel.load(f"{tmp_dir}/risk/model"), applicant_model.application_features(register))
    assert later.where("predicted_score IS NULL").isEmpty()
