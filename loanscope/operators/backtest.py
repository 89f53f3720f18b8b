"""Does the score foresee missed instalments? Past scores against what happened afterwards."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.instalments import is_overdue
from loanscope.operators.scoring import DEFAULT_CATEGORY, DEFAULT_GRACE_DAYS, filter_category, is_late, risk_scores, typed_lines
from loanscope.sources.tables import materialize

#: Scores that agree to this many decimals are equal.
SCORE_DECIMALS = 9


def missed_instalments(ledger: DataFrame, start: str, end: str, as_of: str, grace_days: int = DEFAULT_GRACE_DAYS, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``(credito, n_due, missed_share)`` over instalments due from ``start`` to before ``end``.

    Missed ones were paid late or are overdue at ``as_of``. Repeated lines count once.
    """
    due = (F.col("due") >= F.lit(start).cast("timestamp_ntz")) & (F.col("due") < F.lit(end).cast("timestamp_ntz"))
    lines = typed_lines(filter_category(ledger, category)).where(due & F.col("credito").isNotNull()).dropDuplicates(["seq"])
    missed = (is_late(grace_days) | is_overdue(as_of, grace_days)).cast("int")
    return lines.groupBy("credito").agg(F.count(F.lit(1)).alias("n_due"), F.avg(missed).alias("missed_share"))


def calibrate(loans: DataFrame, score: str, outcome: str, name: str) -> DataFrame:
    """Add ``name``: the mean ``outcome`` to expect at a score, never falling as the score rises.

    Isotonic regression with every row weighing the same. Rows with equal scores are
    averaged first; every partition pools what violates the order before the rest is
    merged, so the fitted steps, not the rows, pass through one place.
    """
    rounded = F.round(score, SCORE_DECIMALS)
    points = materialize(loans.groupBy(rounded.alias("x")).agg(F.avg(outcome).alias("y"), F.count(F.lit(1)).cast("double").alias("weight")))
    if points.isEmpty():
        return loans.withColumn(name, F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="weight", predictionCol=name).fit(points)
    return model.transform(loans.withColumn("x", rounded)).drop("x")


def score_backtest(ledger: DataFrame, arrivals: DataFrame, cutoff: str, end: str, as_of: str) -> DataFrame:
    """Scores as known before ``cutoff`` beside the instalments due from then to ``end``.

    Returns ``(credito, risk_score, n_due, missed_share, expected_share)``, the last
    being the share that loans with such a score miss.
    """
    known = arrivals.where(F.col("recibido_en") < F.lit(cutoff).cast("timestamp_ntz")).select("row_seq")
    scores = risk_scores(ledger.join(known, "row_seq", "left_semi"), validate=False).select("credito", "risk_score")
    loans = materialize(scores.join(missed_instalments(ledger, cutoff, end, as_of), "credito"))
    return calibrate(loans, "risk_score", "missed_share", "expected_share").select("credito", "risk_score", "n_due", "missed_share", "expected_share")
