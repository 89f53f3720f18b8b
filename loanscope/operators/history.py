"""Risk scores as they were known at the end of each month.

Ledger lines reach head office late and out of order. Scoring the lines known
at each month's end shows trends without hindsight, so a line that arrives
late never changes an earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.operators.scoring import (
    COMPONENTS,
    DEFAULT_CATEGORY,
    DEFAULT_GRACE_DAYS,
    components_from_state,
    filter_category,
    partial_state_aggs,
    scores_from_components,
    typed_lines,
)


def score_history(ledger: DataFrame, arrivals: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Every known loan's score at the end of each month in which lines arrived.

    ``arrivals`` holds ``row_seq`` and ``recibido_en``; lines without an arrival
    never count. The lines are reduced to one state per loan and month of
    arrival; running totals over a loan's months give its state at each month's
    end, which holds until its next change. Each month is scaled on its own.
    """
    late = f"n_late_{grace_days}"
    received = arrivals.select(F.col("row_seq").alias("seq"), F.trunc("recibido_en", "month").alias("month"))
    lines = typed_lines(filter_category(ledger, category)).join(received, "seq")
    changes = lines.groupBy("credito", "month").agg(*partial_state_aggs((grace_days,)))

    loan = Window.partitionBy("credito").orderBy("month")
    so_far = loan.rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(c).over(so_far).alias(c) for c in ("n_due", late, "sum_paid", "sum_due", "n_collection")]
    state = changes.select(
        "credito",
        F.col("month").alias("since"),
        F.lead("month").over(loan).alias("until"),
        *totals,
        F.max_by("last_balance", "balance_seq").over(so_far).alias("last_balance"),
        F.min_by("first_principal", "principal_seq").over(so_far).alias("first_principal"),
    )
    # One row with an array of calendar months.
    months = changes.agg(F.collect_set("month").alias("months"))
    holds = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    monthly = state.crossJoin(F.broadcast(months)).withColumn("month", F.explode(holds))
    components = monthly.select("month", "credito", *components_from_state(grace_days))
    scored = scores_from_components(components, by=["month"], few_groups=True)
    return scored.select("month", "credito", "risk_score", *COMPONENTS, F.lag("risk_score").over(loan).alias("previous_score"))
