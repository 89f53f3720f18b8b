"""Per-loan risk components and the portfolio-relative risk score.

Components of a loan, from its ledger lines of the scored product:

* ``late_payment_ratio``: lines paid strictly after due date + grace period
  (time of day counts) over lines with a valid due date; 0 when none. A line
  lacking either date is not late, so an unpaid instalment is not late.
* ``payment_coverage_ratio``: sum paid over sum due, invalid amounts as 0;
  1 when the sum due is 0. Not capped.
* ``outstanding_balance_ratio``: last valid balance over first valid principal
  in sheet order (``row_seq``), not date order; 0 when either is missing or
  the principal is 0.
* ``collection_activity_count``: lines whose collection fee is above 0.

All four come from **one** aggregation keyed by loan, which Spark splits into
a map-side partial and a final stage, so a loan holding a large share of the
ledger is combined on every executor before the shuffle.

The score min-max scales each component over the scored portfolio (a constant
component scales to 0) and weights them, with coverage inverted:

    risk = w_late s(late) + w_cov (1 - s(coverage)) + w_bal s(balance) + w_col s(collections)

Weights are not normalised. Scores are relative to the portfolio: adding a
loan can move every score, and a one-loan portfolio scores ``w_cov``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.parsing import to_double, to_timestamp_ntz
from loanscope.operators.cleaning import require_columns

COMPONENTS = (
    "late_payment_ratio",
    "payment_coverage_ratio",
    "outstanding_balance_ratio",
    "collection_activity_count",
)
SCORE_COLUMNS = ("credito", "risk_score") + COMPONENTS
DEFAULT_WEIGHTS = {
    "late_payment_ratio": 0.4,
    "payment_coverage_ratio": 0.4,
    "outstanding_balance_ratio": 0.2,
    "collection_activity_count": 0.0,
}
DEFAULT_GRACE_DAYS = 5
DEFAULT_CATEGORY = "MOTOS"
CATEGORY_COLUMN = "categoriaProductoCrediticio"


def typed_lines(ledger: DataFrame, order_by: str = "row_seq", keep: Sequence[str] = ()) -> DataFrame:
    """Project the ledger to the typed columns the scoring reads.

    Columns: ``credito``, ``due``, ``paid``, ``amount_due``, ``amount_paid``,
    ``balance``, ``principal``, ``collection``, ``seq`` plus ``keep``.
    """
    t = {f.name: f.dataType for f in ledger.schema.fields}
    return ledger.select(
        *keep,
        F.col("credito"),
        to_timestamp_ntz("fechaEsperadaPago", t["fechaEsperadaPago"]).alias("due"),
        to_timestamp_ntz("fechaPagoRecibido", t["fechaPagoRecibido"]).alias("paid"),
        to_double("cuotaEsperada", t["cuotaEsperada"]).alias("amount_due"),
        to_double("totalTrans", t["totalTrans"]).alias("amount_paid"),
        to_double("saldoCapitalActual", t["saldoCapitalActual"]).alias("balance"),
        to_double("totalDesembolso", t["totalDesembolso"]).alias("principal"),
        to_double("cobranzaTrans", t["cobranzaTrans"]).alias("collection"),
        F.col(order_by).alias("seq"),
    )


def is_late(grace_days: int | Column) -> Column:
    """True when paid strictly after due + grace; false when either date is null."""
    g = grace_days if isinstance(grace_days, Column) else F.lit(int(grace_days))
    late = F.col("paid") > F.col("due") + F.make_dt_interval(days=g)
    return F.coalesce(late, F.lit(False))


def filter_category(payments: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Exact, case-sensitive product filter; pushed into the Parquet scan.

    It runs before scoring, so it sets the population the scores are scaled over.
    """
    return payments.where(F.col(CATEGORY_COLUMN) == F.lit(category))


def flag_late_payment(payments: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Add ``late_payment`` (0/1): paid strictly after due date + grace, time of day included.

    0 when either date is null or invalid, so an unpaid instalment is not late.
    """
    t = {f.name: f.dataType for f in payments.schema.fields}
    paid = to_timestamp_ntz("fechaPagoRecibido", t["fechaPagoRecibido"])
    due = to_timestamp_ntz("fechaEsperadaPago", t["fechaEsperadaPago"])
    late = F.coalesce(paid > due + F.make_dt_interval(days=F.lit(int(grace_days))), F.lit(False))
    return payments.withColumn("late_payment", late.cast("int"))


def flag_collection_activity(payments: DataFrame) -> DataFrame:
    """Add ``collection_activity`` (0/1): collection fee above 0; null, invalid and negative give 0."""
    t = payments.schema["cobranzaTrans"].dataType
    fee = to_double("cobranzaTrans", t)
    return payments.withColumn("collection_activity", F.coalesce(fee > 0, F.lit(False)).cast("int"))


def flag_instalments(ledger: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Per ledger line: ``row_seq``, ``credito``, ``late_payment`` and ``collection_activity``."""
    flagged = flag_collection_activity(flag_late_payment(ledger, grace_days))
    return flagged.select("row_seq", "credito", "late_payment", "collection_activity")


def partial_state_aggs(grace_days: Sequence[int] = (DEFAULT_GRACE_DAYS,)) -> list[Column]:
    """Mergeable per-loan state: counts, sums and sheet-ordered first/last values.

    ``n_late_<g>`` is produced for each grace period in ``grace_days``.
    """
    bal_seq = F.when(F.col("balance").isNotNull(), F.col("seq"))
    pri_seq = F.when(F.col("principal").isNotNull(), F.col("seq"))
    return [
        F.count("due").alias("n_due"),
        *[F.count_if(is_late(g)).alias(f"n_late_{g}") for g in grace_days],
        F.sum(F.coalesce("amount_paid", F.lit(0.0))).alias("sum_paid"),
        F.sum(F.coalesce("amount_due", F.lit(0.0))).alias("sum_due"),
        F.max(bal_seq).alias("balance_seq"),
        F.max_by("balance", bal_seq).alias("last_balance"),
        F.min(pri_seq).alias("principal_seq"),
        F.min_by("principal", pri_seq).alias("first_principal"),
        F.count_if(F.col("collection") > 0).alias("n_collection"),
    ]


def components_from_state(grace_days: int | str = DEFAULT_GRACE_DAYS) -> list[Column]:
    """The four components from the per-loan state columns (late lines from ``n_late_<grace_days>``)."""
    late = F.coalesce(F.try_divide(F.col(f"n_late_{grace_days}").cast("double"), F.col("n_due").cast("double")), F.lit(0.0))
    cover = F.try_divide(F.col("sum_paid"), F.col("sum_due"))
    cover = F.when(cover.isNull() | F.isnan(cover) | (F.abs(cover) == float("inf")), F.lit(1.0)).otherwise(cover)
    balance = F.when(
        F.col("last_balance").isNotNull() & F.col("first_principal").isNotNull() & (F.col("first_principal") != 0),
        F.col("last_balance") / F.col("first_principal"),
    ).otherwise(F.lit(0.0))
    return [
        late.alias("late_payment_ratio"),
        cover.alias("payment_coverage_ratio"),
        balance.alias("outstanding_balance_ratio"),
        F.col("n_collection").cast("bigint").alias("collection_activity_count"),
    ]


def risk_components(
    ledger: DataFrame,
    grace_days: int = DEFAULT_GRACE_DAYS,
    category: str | None = DEFAULT_CATEGORY,
    by: Sequence[str] = (),
    order_by: str = "row_seq",
) -> DataFrame:
    """One row per loan (per ``by`` group) with the four raw components.

    A null ``credito`` forms one loan with a null id. Every line counts,
    repeated lines included.
    """
    rows = filter_category(ledger, category) if category is not None else ledger
    lines = typed_lines(rows, order_by=order_by, keep=by)
    state = lines.groupBy(*by, "credito").agg(*partial_state_aggs((grace_days,)))
    return state.select(*by, "credito", *components_from_state(grace_days))


def late_payment_ratio(payments: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """``(credito, late_payment_ratio)``: late lines over lines with a valid due date; 0 if none."""
    return risk_components(payments, grace_days, category).select("credito", "late_payment_ratio")


def payment_coverage_ratio(payments: DataFrame, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """``(credito, payment_coverage_ratio)``: sum paid over sum due; 1 when nothing is due."""
    return risk_components(payments, category=category).select("credito", "payment_coverage_ratio")


def outstanding_balance_ratio(payments: DataFrame, category: str | None = DEFAULT_CATEGORY, order_by: str = "row_seq") -> DataFrame:
    """``(credito, outstanding_balance_ratio)``: last valid balance over first valid principal in sheet order."""
    return risk_components(payments, category=category, order_by=order_by).select("credito", "outstanding_balance_ratio")


def collection_activity_count(payments: DataFrame, category: str | None = DEFAULT_CATEGORY) -> DataFrame:
    """``(credito, collection_activity_count)``: lines with a collection fee above 0."""
    return risk_components(payments, category=category).select("credito", "collection_activity_count")


def minmax_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), suffix: str = "_scaled", few_groups: bool = False) -> DataFrame:
    """Add ``<col><suffix>`` = (x - min) / (max - min) over all rows (per ``by``).

    A constant column (or a null value) scales to 0. Minima and maxima come
    from a one-row (per group) aggregate joined back; with no groups it is
    broadcast, having exactly one row. ``few_groups`` says that the number of
    groups has a small bound, such as calendar months, and broadcasts them too,
    so that rows aren't shuffled on a few keys.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(
        *[F.min(c).alias(f"_min_{c}") for c in cols],
        *[F.max(c).alias(f"_max_{c}") for c in cols],
    )
    if by:
        joined = df.join(F.broadcast(stats) if few_groups else stats, on=by, how="inner")
    else:
        joined = df.crossJoin(F.broadcast(stats))
    scaled = []
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        s = F.when(hi > lo, (F.col(c) - lo) / (hi - lo))
        scaled.append(F.coalesce(s, F.lit(0.0)).alias(f"{c}{suffix}"))
    return joined.select(*df.columns, *scaled)


def weighted_score(weights: Mapping[str, float | Column] = DEFAULT_WEIGHTS, suffix: str = "_scaled") -> Column:
    """Weighted sum of the scaled components with coverage inverted."""

    def w(name: str) -> Column:
        v = weights.get(name, 0.0)
        return v if isinstance(v, Column) else F.lit(float(v))

    return (
        w("late_payment_ratio") * F.col(f"late_payment_ratio{suffix}")
        + w("payment_coverage_ratio") * (F.lit(1.0) - F.col(f"payment_coverage_ratio{suffix}"))
        + w("outstanding_balance_ratio") * F.col(f"outstanding_balance_ratio{suffix}")
        + w("collection_activity_count") * F.col(f"collection_activity_count{suffix}")
    )


def scores_from_components(
    components: DataFrame,
    weights: Mapping[str, float | Column] = DEFAULT_WEIGHTS,
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Scale components over the portfolio (per ``by``) and weight them."""
    scaled = minmax_scale(components, COMPONENTS, by=by, few_groups=few_groups)
    return scaled.select(*by, "credito", weighted_score(weights).alias("risk_score"), *COMPONENTS)


def validate_ledger(ledger: DataFrame, category: str = DEFAULT_CATEGORY) -> None:
    """Refuse a ledger lacking required columns or rows of the scored category."""
    require_columns(ledger)
    if filter_category(ledger, category).isEmpty():
        raise ValueError(f"ledger has no rows of category {category!r}")


def risk_scores(
    ledger: DataFrame,
    grace_days: int = DEFAULT_GRACE_DAYS,
    weights: Mapping[str, float] = DEFAULT_WEIGHTS,
    category: str = DEFAULT_CATEGORY,
    by: Sequence[str] = (),
    order_by: str = "row_seq",
    validate: bool = True,
) -> DataFrame:
    """Score every loan of ``category``: ``credito, risk_score`` and the raw components.

    With ``by`` (e.g. ``["source_file"]``) each group is scored as its own
    portfolio. Raises ``ValueError`` for input missing required columns or
    rows of the category.
    """
    if validate:
        validate_ledger(ledger, category)
    comps = risk_components(ledger, grace_days, category, by=by, order_by=order_by)
    return scores_from_components(comps, weights, by=by)


def grace_sensitivity(ledger: DataFrame, graces: Sequence[int] = tuple(range(31)), category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Per grace period: late lines of the category and the mean late ratio over its loans.

    One per-loan aggregation counts late lines for every grace period at once;
    the per-period totals are then a tiny second aggregation.
    """
    lines = typed_lines(filter_category(ledger, category))
    state = lines.groupBy("credito").agg(*partial_state_aggs(graces))
    entries = F.array(
        *[
            F.struct(
                F.lit(int(g)).alias("grace_days"),
                F.col(f"n_late_{g}").alias("_late"),
                F.coalesce(F.try_divide(F.col(f"n_late_{g}").cast("double"), F.col("n_due").cast("double")), F.lit(0.0)).alias("_ratio"),
            )
            for g in graces
        ]
    )
    totals = state.select(F.inline(entries)).groupBy("grace_days").agg(F.sum("_late").alias("_late"), F.avg("_ratio").alias("mean_late_ratio"))
    # Without rows of the category every period has no late line and no mean.
    periods = ledger.sparkSession.range(1).select(F.explode(F.array(*[F.lit(int(g)) for g in graces])).alias("grace_days"))
    return periods.join(totals, "grace_days", "left").select("grace_days", F.coalesce("_late", F.lit(0)).cast("bigint").alias("late_rows"), "mean_late_ratio")


#: Up to so many scenarios, each one's minima and maxima are sent to every task.
BROADCAST_SCENARIOS = 10_000
SCENARIO_WEIGHT_COLUMNS = {
    "late_payment_ratio": "pesoMora",
    "payment_coverage_ratio": "pesoCobertura",
    "outstanding_balance_ratio": "pesoSaldo",
    "collection_activity_count": "pesoCobranza",
}


def scenario_scores(
    ledger: DataFrame,
    scenarios: DataFrame,
    category: str = DEFAULT_CATEGORY,
    scenario_key: str = "escenario_id",
    grace_col: str = "diasGracia",
    weight_cols: Mapping[str, str] = SCENARIO_WEIGHT_COLUMNS,
) -> DataFrame:
    """Score the portfolio under every scenario (grace period and weights).

    The ledger is aggregated once per loan, counting late lines for each
    distinct grace period of the scenario table; the per-loan state is then
    paired with every scenario and scaled within each. No scenarios, no rows.
    """
    graces = sorted({int(r[0]) for r in scenarios.select(grace_col).distinct().collect() if r[0] is not None})
    lines = typed_lines(filter_category(ledger, category))
    state = lines.groupBy("credito").agg(*partial_state_aggs(graces))
    n_late = F.lit(None).cast("bigint") if not graces else None
    for g in graces:
        cond = F.col(grace_col) == g
        n_late = F.when(cond, F.col(f"n_late_{g}")) if n_late is None else n_late.when(cond, F.col(f"n_late_{g}"))
    scen = scenarios.select(
        F.col(scenario_key).alias("_sid"),
        F.col(grace_col),
        *[F.col(c).cast("double").alias(f"_w_{comp}") for comp, c in weight_cols.items()],
    )
    paired = state.crossJoin(scen).withColumn("n_late_sc", n_late)
    comps = paired.select(
        "_sid",
        "credito",
        *[F.col(f"_w_{c}") for c in weight_cols],
        *components_from_state("sc"),
    )
    few = scenarios.limit(BROADCAST_SCENARIOS + 1).count() <= BROADCAST_SCENARIOS
    scaled = minmax_scale(comps, COMPONENTS, by=["_sid"], few_groups=few)
    weights = {c: F.col(f"_w_{c}") for c in weight_cols}
    return scaled.select(
        F.col("_sid").alias(scenario_key),
        "credito",
        weighted_score(weights).alias("risk_score"),
        *COMPONENTS,
    )
