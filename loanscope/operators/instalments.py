"""Portfolio reports over the instalment lines of the ledger.

* :func:`arrears`: loans with instalments past due and unpaid. The risk score
  counts only late *payments*, so these loans can look better than they are.
* :func:`vintage_curves`: how lateness builds up with loan age, per month of
  disbursement.
* :func:`stage_transitions`: how often loans move between collection stages.
* :func:`arrears_survival`: what share of loans never missed an instalment up to
  an age, per group of loans.
* :func:`portfolio_at_risk`: how much principal sits in loans with an instalment
  long unpaid, month by month.

One credit line can hold a large share of the ledger, so no step gathers the
lines of a loan in one task: windows run over one row per loan and month, or
over the lines of one range partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.parsing import to_timestamp_ntz
from loanscope.operators.scoring import DEFAULT_CATEGORY, DEFAULT_GRACE_DAYS, filter_category, is_late, typed_lines
from loanscope.sources.tables import materialize


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def is_overdue(as_of: str, grace_days: int = DEFAULT_GRACE_DAYS) -> Column:
    """True for a typed line whose due date plus grace passed before ``as_of`` without any payment."""
    passed = F.col("due") + F.make_dt_interval(days=F.lit(int(grace_days))) < F.lit(as_of).cast("timestamp_ntz")
    return F.coalesce(passed & F.col("paid").isNull() & ~F.coalesce(F.col("amount_paid") > 0, F.lit(False)), F.lit(False))


def arrears(ledger: DataFrame, scores: DataFrame, as_of: str, grace_days: int = DEFAULT_GRACE_DAYS, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """One row per loan with overdue lines at ``as_of``, beside its risk score.

    A line is overdue when its due date plus grace has passed, it has no valid
    payment date and nothing was paid. Repeated lines (equal ``row_seq``)
    count once; an invalid amount due counts as 0.
    """
    until = F.lit(as_of).cast("timestamp_ntz")
    lines = typed_lines(filter_category(ledger, category)).where(is_overdue(as_of, grace_days))
    lines = lines.select("seq", "credito", "due", "amount_due").dropDuplicates(["seq"])
    loans = lines.groupBy("credito").agg(
        F.count(F.lit(1)).alias("n_overdue"),
        F.sum(F.coalesce("amount_due", F.lit(0.0))).alias("overdue_amount"),
        F.min("due").alias("oldest_due"),
    )
    score = scores.select(F.col("credito").alias("_scored"), "risk_score")
    joined = loans.join(score, F.col("credito").eqNullSafe(F.col("_scored")), "left")
    days = F.extract(F.lit("DAY"), until - F.col("oldest_due")).cast("bigint")
    return joined.select("credito", "n_overdue", "overdue_amount", "oldest_due", days.alias("days_overdue"), "risk_score")


def vintage_curves(ledger: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Late and due lines per month of disbursement and months on book.

    A loan's vintage is the month of its first valid disbursement date in
    sheet order; loans without an id or such a date are left out. Repeated
    lines count each time, as in the score.
    """
    rows = filter_category(ledger, category).where(F.col("credito").isNotNull())
    disbursed = to_timestamp_ntz("fechaDesembolso", ledger.schema["fechaDesembolso"].dataType)
    lines = typed_lines(rows, keep=["fechaDesembolso"]).withColumn("disbursed", disbursed)
    # One row per loan and due month, then the loan's first disbursement over its months.
    months = lines.groupBy("credito", F.trunc("due", "month").alias("due_month")).agg(
        F.count("due").alias("n_due"),
        F.count_if(is_late(grace_days)).alias("n_late"),
        F.min(F.when(F.col("disbursed").isNotNull(), F.struct("seq", "disbursed"))).alias("first"),
    )
    first = F.min("first").over(Window.partitionBy("credito"))["disbursed"]
    aged = months.withColumn("vintage", F.trunc(first, "month")).where("vintage IS NOT NULL AND due_month IS NOT NULL")
    age = (_month_number(F.col("due_month")) - _month_number(F.col("vintage"))).cast("int")
    curve = aged.groupBy("vintage", age.alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("n_due").alias("n_due"), F.sum("n_late").alias("n_late")
    )
    so_far = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    ratio = F.sum("n_late").over(so_far) / F.sum("n_due").over(so_far)
    return curve.withColumn("cumulative_late_ratio", ratio)


def arrears_survival(
    ledger: DataFrame, groups: DataFrame, by: str, as_of: str, grace_days: int = DEFAULT_GRACE_DAYS, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Kaplan-Meier curve of the time to a loan's first missed instalment, per ``by``.

    ``groups`` has one row per loan with ``credito`` and ``by`` (null is a group of
    its own); other loans are left out. Time is in calendar months from the month of
    the first valid disbursement. An instalment is missed if it was paid late or is
    overdue at ``as_of``; loans that missed none leave the curve after their last
    due month. Returns ``(by, months_on_book, n_at_risk, n_missed, share_clean)`` for
    each age at which a loan first missed one.
    """
    rows = filter_category(ledger, category).where(F.col("credito").isNotNull())
    disbursed = to_timestamp_ntz("fechaDesembolso", ledger.schema["fechaDesembolso"].dataType)
    lines = typed_lines(rows, keep=["fechaDesembolso"]).withColumn("disbursed", disbursed)
    month = _month_number(F.col("due"))
    loans = lines.groupBy("credito").agg(
        F.min(F.when(F.col("disbursed").isNotNull(), F.struct("seq", "disbursed"))).alias("first"),
        F.min(F.when(is_late(grace_days) | is_overdue(as_of, grace_days), month)).alias("missed"),
        F.max(month).alias("last"),
    )
    age = (F.coalesce("missed", "last") - _month_number(F.col("first.disbursed"))).cast("int")
    ended = loans.join(groups.select("credito", by), "credito").select(by, age.alias("months_on_book"), F.col("missed").isNotNull().cast("int").alias("missed"))
    ages = ended.where("months_on_book IS NOT NULL").groupBy(by, "months_on_book").agg(F.count(F.lit(1)).alias("n"), F.sum("missed").alias("n_missed"))
    later = Window.partitionBy(by).orderBy(F.desc("months_on_book"))
    earlier = Window.partitionBy(by).orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    curve = ages.withColumn("n_at_risk", F.sum("n").over(later)).where("n_missed > 0")
    share = F.product(1 - F.col("n_missed") / F.col("n_at_risk")).over(earlier)
    return curve.select(by, "months_on_book", "n_at_risk", "n_missed", share.alias("share_clean"))


def portfolio_at_risk(ledger: DataFrame, until: str, days: int = 30, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Principal outstanding in loans with an instalment unpaid for over ``days``, at each month's end.

    One row per month, before ``until``, in which a line falls due:
    ``(month, n_loans, n_at_risk, outstanding, at_risk, share)``. Loans count from
    their first due month on. A loan's balance is the last valid one by due date;
    repeated lines count once. Each loan gives one row per month in which
    something about it changes, and the portfolio's totals are sums of the changes.
    """
    lines = typed_lines(filter_category(ledger, category)).where("credito IS NOT NULL AND due IS NOT NULL").dropDuplicates(["seq"])
    due, paid = _month_number(F.col("due")), _month_number(F.col("paid"))
    counts = _month_number(F.col("due") + F.make_dt_interval(days=F.lit(int(days))))
    unpaid = F.when(F.col("paid").isNotNull(), paid > counts).otherwise(~F.coalesce(F.col("amount_paid") > 0, F.lit(False)))
    # Sums of changes must cancel exactly, so balances are decimals here.
    balance = F.when(F.col("balance").isNotNull(), F.struct("due", "seq", F.col("balance").cast("decimal(28, 6)").alias("amount")))
    nothing = F.lit(None).cast("struct<due: timestamp_ntz, seq: bigint, amount: decimal(28, 6)>")
    events = F.array(
        F.struct(due.alias("at"), balance.alias("balance"), F.lit(1).alias("n_due"), F.lit(0).alias("unpaid")),
        F.struct(F.when(unpaid, counts).alias("at"), nothing.alias("balance"), F.lit(0).alias("n_due"), F.lit(1).alias("unpaid")),
        F.struct(F.when(unpaid, paid).alias("at"), nothing.alias("balance"), F.lit(0).alias("n_due"), F.lit(-1).alias("unpaid")),
    )
    months = lines.select("credito", F.inline(events)).where("at IS NOT NULL").groupBy("credito", "at").agg(
        F.max("balance").alias("balance"), F.sum("n_due").alias("n_due"), F.sum("unpaid").alias("unpaid")
    )
    loan = Window.partitionBy("credito").orderBy("at")
    so_far = loan.rowsBetween(Window.unboundedPreceding, 0)
    state = months.select("credito", "at", "n_due", F.coalesce(F.max("balance").over(so_far)["amount"], F.lit(0)).alias("owed"), (F.sum("unpaid").over(so_far) > 0).cast("int").alias("risky"))
    state = state.withColumn("owed_at_risk", F.col("owed") * F.col("risky")).withColumn("known", F.lit(1))
    totals = {"n_loans": "known", "n_at_risk": "risky", "outstanding": "owed", "at_risk": "owed_at_risk"}
    changes = state.select("at", "n_due", *[(F.col(c) - F.coalesce(F.lag(c).over(loan), F.lit(0))).alias(n) for n, c in totals.items()])
    monthly = changes.groupBy("at").agg(F.sum("n_due").alias("n_due"), *[F.sum(n).alias(n) for n in totals])
    every_month = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select("at", "n_due", *[F.sum(n).over(every_month).alias(n) for n in totals])
    month = F.make_date(F.expr("(at - 1) div 12"), F.pmod(F.col("at") - 1, F.lit(12)) + 1, F.lit(1))
    shown = running.where("n_due > 0").select(month.alias("month"), "n_loans", "n_at_risk", F.col("outstanding").cast("double").alias("outstanding"), F.col("at_risk").cast("double").alias("at_risk"))
    return shown.where(F.col("month") < F.lit(until).cast("date")).withColumn("share", F.try_divide("at_risk", "outstanding"))


def stage_transitions(ledger: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Moves between the collection stages of a loan's consecutive lines.

    Lines are ordered by due date, ties by ``row_seq``; lines without id, stage
    or valid due date are passed over and repeated lines count once. The sorted
    lines are divided into ranges, so a loan may span several: moves within a
    range come from its lines, moves between ranges from their first and last.
    """
    due = to_timestamp_ntz("fechaEsperadaPago", ledger.schema["fechaEsperadaPago"].dataType)
    lines = filter_category(ledger, category).select("row_seq", "credito", F.col("reglaCobranza").alias("stage"), due.alias("due"))
    lines = lines.where("credito IS NOT NULL AND stage IS NOT NULL AND due IS NOT NULL").dropDuplicates(["row_seq"])
    # Written once: range boundaries are sampled, so a second evaluation could divide the lines differently.
    ranged = materialize(lines.repartitionByRange("credito", "due", "row_seq").withColumn("range", F.spark_partition_id()))

    in_range = Window.partitionBy("range", "credito").orderBy("due", "row_seq")
    within = ranged.select(F.col("stage").alias("from_stage"), F.lead("stage").over(in_range).alias("to_stage"))
    position = F.struct("due", "row_seq")
    ends = ranged.groupBy("credito", "range").agg(F.min_by("stage", position).alias("first"), F.max_by("stage", position).alias("from_stage"))
    between = ends.select("from_stage", F.lead("first").over(Window.partitionBy("credito").orderBy("range")).alias("to_stage"))

    moves = within.unionByName(between).where("to_stage IS NOT NULL").groupBy("from_stage", "to_stage").agg(F.count(F.lit(1)).alias("n"))
    return moves.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_stage")))
