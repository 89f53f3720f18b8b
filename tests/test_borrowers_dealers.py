"""Reports on dealers, offices, borrowers and segments against plain Python. All rows that the tests write out are made up."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from loanscope.operators import borrowers
from loanscope.operators.backtest import calibrate
from loanscope.operators.components import connected_components
from loanscope.plans import portfolio, register, settings
from loanscope.plans.common import AS_OF, scores
from loanscope.sources.tables import read_table

from test_portfolio import distinct_lines, typed_ledger


def missed(r, as_of=datetime.fromisoformat(AS_OF)):
    due, paid = r["fechaEsperadaPago"], r["fechaPagoRecibido"]
    late = paid is not None and paid > due + timedelta(days=5)
    return late or (paid is None and due + timedelta(days=5) < as_of and not (r["totalTrans"] or 0) > 0)


def month(t):
    return t.year * 12 + t.month


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return typed_ledger(spark, sf0001)


def test_survival(spark, sf0001, lines):
    channel = {r["numeroCredito"]: r["canalVenta"] for r in portfolio.clean_register(spark, sf0001).collect()}
    loans = defaultdict(lambda: [None, None, None])
    for r in lines:
        loan = loans[r["credito"]]
        if r["fechaDesembolso"] and loan[0] is None:
            loan[0] = month(r["fechaDesembolso"])
        if r["fechaEsperadaPago"]:
            m = month(r["fechaEsperadaPago"])
            loan[1] = max(m, loan[1] or m)
            if missed(r):
                loan[2] = min(m, loan[2] or m)
    ended = defaultdict(list)
    for loan, (start, last, first_missed) in loans.items():
        if loan in channel and start and last:
            ended[channel[loan]].append(((first_missed or last) - start, first_missed is not None))
    want = set()
    for group, ends in ended.items():
        share = 1.0
        for age in sorted({a for a, m in ends if m}):
            at_risk, out = sum(a >= age for a, _ in ends), sum(a == age and m for a, m in ends)
            share *= 1 - out / at_risk
            want.add((group, age, at_risk, out, round(share, 9)))
    assert {(*r[:4], round(r[4], 9)) for r in portfolio.arrears_survival(spark, sf0001).collect()} == want != set()


def test_portfolio_at_risk(spark, sf0001, lines):
    rows = [r for r in distinct_lines(lines) if r["credito"] and r["fechaEsperadaPago"]]
    found = {r["month"]: tuple(r)[1:] for r in portfolio.portfolio_at_risk(spark, sf0001).collect()}
    assert set(found) == {m for m in {r["fechaEsperadaPago"].date().replace(day=1) for r in rows} if m < datetime(2025, 7, 1).date()}
    for start in sorted(found)[::7]:
        end = datetime(start.year + start.month // 12, start.month % 12 + 1, 1)
        balance, risky = {}, set()
        for r in sorted((r for r in rows if r["fechaEsperadaPago"] < end), key=lambda r: (r["fechaEsperadaPago"], r["row_seq"])):
            balance.setdefault(r["credito"], 0.0)
            if r["saldoCapitalActual"] is not None:
                balance[r["credito"]] = r["saldoCapitalActual"]
            paid = r["fechaPagoRecibido"]
            unpaid = paid >= end if paid else not (r["totalTrans"] or 0) > 0
            if unpaid and r["fechaEsperadaPago"] < end - timedelta(days=30):
                risky.add(r["credito"])
        total, at_risk = sum(balance.values()), sum(balance[c] for c in risky)
        assert found[start] == (len(balance), len(risky), pytest.approx(total), pytest.approx(at_risk), pytest.approx(at_risk / total) if total else None)


def test_backtest(spark, sf0001, lines):
    found = portfolio.score_backtest(spark, sf0001).collect()
    due = defaultdict(list)
    for r in distinct_lines(lines):
        if r["credito"] and r["fechaEsperadaPago"] and datetime(2024, 12, 1) <= r["fechaEsperadaPago"] < datetime(2025, 6, 1):
            due[r["credito"]].append(missed(r))
    assert found
    for r in found:
        assert (r["n_due"], r["missed_share"]) == (len(due[r["credito"]]), pytest.approx(np.mean(due[r["credito"]])))
    assert np.mean([r["expected_share"] for r in found]) == pytest.approx(np.mean([r["missed_share"] for r in found]))


def test_calibration_pools_all_violators(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 60) / 10, rng.random()) for _ in range(400)]
    blocks = []
    for x in sorted({x for x, _ in rows}):
        ys = [y for z, y in rows if z == x]
        blocks.append([sum(ys), len(ys), [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, xs = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + xs]
    want = {x: total / n for total, n, xs in blocks for x in xs}
    fitted = calibrate(spark.createDataFrame(rows, "x0 double, y0 double").repartition(7), "x0", "y0", "fit").collect()
    assert len(fitted) == 400 and all(r["fit"] == pytest.approx(want[r["x0"]]) for r in fitted)


def test_dealers_are_judged_without_hindsight(spark, sf0001, lines):
    arrived = {r["row_seq"]: r["recibido_en"] for r in read_table(spark, sf0001, "recepciones").collect()}
    listed = read_table(spark, sf0001, "creditos").collect()
    loans, history = defaultdict(set), defaultdict(list)
    for r in listed:
        loans[r["concesionario"]].add(r["numeroCredito"])
    for r in distinct_lines(lines):
        if r["fechaEsperadaPago"] and r["row_seq"] in arrived:
            paid = r["fechaPagoRecibido"]
            history[r["credito"]].append((arrived[r["row_seq"]], bool(paid and paid > r["fechaEsperadaPago"] + timedelta(days=5))))
    want = []
    for r in listed:
        dealer, applied = r["concesionario"], r["fechaSolicitud"]
        known = [late for c in loans[dealer] if c is not None for t, late in history[c] if t < applied] if dealer and applied else []
        want.append((r["numeroCredito"], r["source_file"], dealer, applied, len(known), round(np.mean(known), 9) if known else None))
    found = [(*r[:5], None if r[5] is None else round(r[5], 9)) for r in portfolio.dealer_track_record(spark, sf0001).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert any(w[4] for w in want)


def test_office_delays_lie_within_the_rank_error(spark, sf0001, lines):
    office = {r["source_file"]: r["oficina"] for r in read_table(spark, sf0001, "cargas").collect()}
    delays = defaultdict(list)
    for r in distinct_lines(lines):
        if r["fechaEsperadaPago"] and r["fechaPagoRecibido"] and r["source_file"] in office:
            delays[office[r["source_file"]]].append((r["fechaPagoRecibido"] - r["fechaEsperadaPago"]) / timedelta(days=1))
    found = portfolio.office_delay_quantiles(spark, sf0001).collect()
    assert len(found) == 12 * len(delays) > 12
    for r in found:
        those = sorted(delays[r["oficina"]] if r["scope"] == "own" else [d for o, ds in delays.items() if o != r["oficina"] for d in ds])
        n = len(those)
        low, high = max(1, int(r["p"] * n - 0.01 * n)), min(n, int(np.ceil(r["p"] * n + 0.01 * n)) + 1)
        assert r["n"] == n and those[low - 1] - 1e-9 <= r["delay_days"] <= those[high - 1] + 1e-9


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("few", [0, 1000])
def test_nearly_equal_names_are_linked(spark, few):
    rng = random.Random(7)
    names = {"ANA", "AN", "", "A", "BB", "ANNA", "XANA"} | {"".join(rng.choice("ABC") for _ in range(rng.randint(5, 9))) for _ in range(70)}
    people = [(i, ["d1", "d2"][i % 5 == 0], n) for i, n in enumerate(sorted(names))]
    links = {tuple(r) for r in borrowers.similar_names(spark.createDataFrame(people, "id long, born string, name string"), few).collect()}
    assert links == {(i, j) for i, d, a in people for j, e, b in people if i < j and d == e and edits(a, b) <= 2}


def test_components(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(60)] + [(5, 5), (300, 2), (2, 300)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: root[n] for n in linked}


def test_exposure_counts_every_loan_once(spark, sf0001):
    clean = {r["numeroCredito"]: r for r in portfolio.clean_register(spark, sf0001).collect()}
    risk = {r["credito"]: r["risk_score"] for r in scores(spark, sf0001).collect()}
    found = portfolio.borrower_exposure(spark, sf0001).collect()
    assert sorted(loan for r in found for loan in r["loans"]) == sorted(clean)
    for r in found:
        assert r["borrower_id"] == r["loans"][0] == min(r["loans"]) and r["n_loans"] == len(r["loans"])
        assert r["max_risk_score"] == max((risk[c] for c in r["loans"] if c in risk), default=None)
        assert len({clean[c]["fechaNacimiento"] for c in r["loans"]}) == 1


def test_risky_segments(spark, sf0001):
    from loanscope.plans.common import scored_register_full

    rows = [r.asDict() for r in scored_register_full(spark, sf0001).collect()]
    found = register.risky_segments(spark, sf0001).collect()
    variables = [r["variable"] for r in register.segment_variables(spark, sf0001).orderBy("position").collect()][1:]
    text = lambda v: None if v is None else str(v).lower() if isinstance(v, bool) else str(int(v)) if isinstance(v, float) and v == int(v) else str(v)
    pairs, alone = defaultdict(list), defaultdict(list)
    for r in rows:
        held = [(v, text(r[v])) for v in variables if r[v] is not None]
        for i, a in enumerate(held):
            alone[a].append(r["risk_score"])
            for b in held[i + 1 :]:
                pairs[a + b].append(r["risk_score"])
    want = {p: s for p, s in pairs.items() if len(s) >= 0.01 * len(rows)}
    assert [r["rank"] for r in sorted(found, key=lambda r: r["rank"])] == list(range(1, len(want) + 1))
    for r in found:
        s = want[tuple(r)[1:5]]
        assert (r["n"], r["mean_risk_score"]) == (len(s), pytest.approx(np.mean(s)))
        assert r["riskier_part"] == pytest.approx(max(np.mean(alone[tuple(r)[1:3]]), np.mean(alone[tuple(r)[3:5]])))


def test_settings_reach_every_view(spark, sf0001):
    weighted = settings.Settings(grace_days=0, late_weight=1.0, coverage_weight=0.0, balance_weight=0.0, collection_weight=0.0)
    plain, own, classes = (
        {(r["part"], r["name"]): r for r in settings.analysis_run(spark, sf0001, settings.Analysis(s, ("ocupacion", "puntajeBuro"), bins, 4)).collect()}
        for s, bins in ((settings.Settings(), None), (weighted, None), (weighted, 2))
    )
    assert len(plain) == len(own) == 7
    for name, column in ((("feature", "puntajeBuro"), "pearson"), (("feature", "ocupacion"), "anova"), (("feature", "ocupacion"), "mi"), (("segment", "risk_score"), "segment_avg")):
        assert plain[name][column] != own[name][column]
    assert classes["feature", "puntajeBuro"]["pearson"] != own["feature", "puntajeBuro"]["pearson"]
    with pytest.raises(ValueError):
        settings.Analysis(insight_bins=11)
