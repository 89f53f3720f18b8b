import numpy as np
import pandas as pd
from pyspark.sql import functions as F
import pytest

from loanscope.functions.stats import digamma_scalar as psi
from loanscope.plans.features import scored_register_rows

X = [0, 1, 6, 10, 23, 26, 34, 41, 53, 55]
LABELS = list("aaaabbbbbc")
Y = [1, 0, 13, 4, 28, 47, 33, 54, 70, 64]


def ksg_brute(x, y, k=3):
    d = np.maximum(np.abs(x[:, None] - x[None, :]), np.abs(y[:, None] - y[None, :]))
    np.fill_diagonal(d, np.iinfo(np.int64).max)
    r = np.sort(d, axis=1)[:, k - 1]
    nx = (np.abs(x[:, None] - x[None, :]) < r[:, None]).sum(1) - 1
    ny = (np.abs(y[:, None] - y[None, :]) < r[:, None]).sum(1) - 1
    n = len(x)
    return max(0.0, psi(n) + psi(k) - np.mean([psi(int(v) + 1) for v in nx]) - np.mean([psi(int(v) + 1) for v in ny]))


def ross_brute(lab, y, k=3):
    lab, y = np.asarray(lab), np.asarray(y)
    u, c = np.unique(lab, return_counts=True)
    cnt = dict(zip(u, c))
    keep = np.array([cnt[v] > 1 for v in lab])
    lab, y = lab[keep], y[keep]
    if len(y) == 0:
        return 0.0
    ks, ns, ms = [], [], []
    for i in range(len(y)):
        same = np.nonzero(lab == lab[i])[0]
        same = same[same != i]
        ki = min(k, len(same))
        r = np.sort(np.abs(y[same] - y[i]))[ki - 1]
        ks.append(psi(ki))
        ns.append(psi(int(cnt[lab[i]])))
        ms.append(psi(int(max((np.abs(y - y[i]) < r).sum(), 1))))
    return max(0.0, psi(len(y)) + np.mean(ks) - np.mean(ns) - np.mean(ms))


def far_and_near(n, rng):
    """A dense crowd, a line of equal x, repeated points, and a few points far from all."""
    x, y = rng.normal(size=n) * 2**40, rng.normal(size=n) * 2**40
    x[: n // 5] = 2**39
    x[-n // 10 :], y[-n // 10 :] = 2**41, -(2**41)
    x[:6] = 2**58 * rng.normal(size=6)
    return x.astype(np.int64), y.astype(np.int64)


def test_scores_are_read_once_for_the_features(spark, sf0001):
    plan = scored_register_rows(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "fechaPagoRecibido" not in plan


def test_insight_matrix_wide(spark, sf0001):
    from loanscope.operators.features import prepare_insight_features
    from loanscope.plans.common import register_with_age, scores

    wide = prepare_insight_features(register_with_age(spark, sf0001), scores(spark, sf0001), bins=3)
    assert "numeroCredito" in wide.columns and "risk_score_binned" in wide.columns
    nulls = wide.select([F.count_if(F.col(c).isNull()).alias(c) for c in ("genero", "ingresosMensuales", "age")]).collect()[0]
    assert tuple(nulls) == (0, 0, 0)
