"""Customer segments: which variables can define one, their levels, and how a
segment's scores compare with the whole portfolio.

A segment is a conjunction of constraints. A constraint names a variable and
either a list of allowed levels or an inclusive numeric range (either side
open). Levels are given as text and read in the column's own type, so ``'2'``
matches the number 2 and ``'false'`` the boolean false; text matches exactly.
A null value never matches. An empty or missing level list, or a constraint
without a variable, imposes nothing; no constraints keep every row.

Many segments at once are a table of constraints that is joined with the rows'
values: a row is in a segment if it meets as many constraints as the segment has.
Their number doesn't change the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from loanscope.functions.parsing import level_text
from loanscope.functions.stats import regularized_beta
from loanscope.operators.ordering import positions_within
from loanscope.operators.scoring import COMPONENTS
from loanscope.sources.tables import materialize

METRICS = ("risk_score",) + COMPONENTS
DISCRETE_LIMIT = 20


@dataclass(frozen=True)
class Constraint:
    variable: str | None
    levels: Sequence[str] | None = None
    minimum: float | None = None
    maximum: float | None = None


@dataclass
class Segment:
    constraints: list[Constraint] = field(default_factory=list)


def constraint_predicate(df: DataFrame, c: Constraint) -> Column:
    """Boolean column for one constraint (null-safe: null values never match)."""
    if c.variable is None:
        return F.lit(True)
    if c.variable not in df.columns:
        return F.lit(False)
    dtype = df.schema[c.variable].dataType
    col = F.col(c.variable)
    pred = F.lit(True)
    if c.levels:
        if isinstance(dtype, StringType):
            values = [F.lit(v) for v in c.levels]
        else:
            values = [F.lit(v).try_cast(dtype) for v in c.levels]
        pred = pred & F.coalesce(col.isin(*values), F.lit(False))
    # A range bounds numeric variables (age in practice); it has no meaning for text.
    if isinstance(dtype, NumericType):
        if c.minimum is not None:
            pred = pred & F.coalesce(col >= F.lit(float(c.minimum)), F.lit(False))
        if c.maximum is not None:
            pred = pred & F.coalesce(col <= F.lit(float(c.maximum)), F.lit(False))
    return pred


def segment_predicate(df: DataFrame, segment: Segment | Sequence[Constraint]) -> Column:
    constraints = segment.constraints if isinstance(segment, Segment) else list(segment)
    pred = F.lit(True)
    for c in constraints:
        pred = pred & constraint_predicate(df, c)
    return pred


def filter_segment(df: DataFrame, segment: Segment | Sequence[Constraint]) -> DataFrame:
    """Rows of ``df`` in the segment; Catalyst pushes the filter below the score join."""
    return df.where(segment_predicate(df, segment))


def segment_variables(scored: DataFrame, register_columns: Sequence[str], key: str = "numeroCredito", age: str = "age") -> DataFrame:
    """``(position, variable, kind)``: age first ('range'), then register columns
    (table order) that are text or have fewer than 20 distinct non-null values
    over the scored register rows ('levels')."""
    candidates = [c for c in register_columns if c not in (key, age)]
    numeric = [c for c in candidates if not isinstance(scored.schema[c].dataType, StringType)]
    counts = scored.agg(F.lit(0).alias("_z"), *[F.count_distinct(c).alias(c) for c in numeric])
    entries = [F.struct(F.lit(age).alias("variable"), F.lit("range").alias("kind"), F.lit(0).alias("_o"), F.lit(True).alias("_keep"))]
    for i, c in enumerate(candidates):
        keep = F.lit(True) if c not in numeric else (F.col(c) < DISCRETE_LIMIT)
        entries.append(F.struct(F.lit(c).alias("variable"), F.lit("levels").alias("kind"), F.lit(i + 1).alias("_o"), keep.alias("_keep")))
    long = counts.select(F.inline(F.array(*entries))).where("_keep")
    w = Window.orderBy("_o")
    return long.select(F.row_number().over(w).cast("int").alias("position"), "variable", "kind")


def segment_domains(scored: DataFrame, variables: Sequence[str], age: str = "age") -> DataFrame:
    """``(variable, level, position, min, max)``: the choosable levels of each
    variable as text, by code-point order; one row with the age range."""
    levels = [v for v in variables if v != age]
    entries = F.array(*[F.struct(F.lit(v).alias("variable"), level_text(v, scored.schema[v].dataType).alias("level")) for v in levels])
    distinct = scored.select(F.inline(entries)).where(F.col("level").isNotNull()).distinct()
    ranked = positions_within(distinct, ["variable"], ["level"], out="_pos").select(
        "variable",
        "level",
        F.col("_pos").cast("int").alias("position"),
        F.lit(None).cast("bigint").alias("min"),
        F.lit(None).cast("bigint").alias("max"),
    )
    if age in variables and age in scored.columns:
        ages = scored.agg(F.min(age).cast("bigint").alias("min"), F.max(age).cast("bigint").alias("max")).select(
            F.lit(age).alias("variable"), F.lit(None).cast("string").alias("level"), F.lit(None).cast("int").alias("position"), "min", "max"
        )
        ranked = ranked.unionByName(ages)
    return ranked


def risky_segments(scored: DataFrame, variables: Sequence[str], least_share: float = 0.01) -> DataFrame:
    """Every two levels of different variables that occur together often, by their mean risk score.

    ``variables`` are in order of position. Returns ``(rank, variable_a, level_a,
    variable_b, level_b, n, mean_risk_score, riskier_part)`` for combinations in at
    least ``least_share`` of the rows; ``riskier_part`` is the higher mean of the two
    levels alone. A combination is never more frequent than its levels, so rarer levels
    are left out before rows are combined; at most ``1 / least_share`` of a variable remain.
    """
    def levels(names):
        return [F.struct(F.lit(i).alias("position"), F.lit(v).alias("variable"), level_text(v, scored.schema[v].dataType).alias("level")) for i, v in names]

    score = F.col("risk_score")
    n_rows = scored.count()
    names = list(enumerate(variables))
    alone = scored.select("risk_score", F.inline(F.array(*levels(names)))).where("level IS NOT NULL").groupBy("position", "variable", "level")
    alone = materialize(alone.agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean")).where(F.col("n") >= least_share * n_rows))
    frequent: dict[int, list[str]] = {}
    for r in alone.select("position", "level").collect():
        frequent.setdefault(r["position"], []).append(r["level"])

    held = F.array(*[F.when(x["level"].isin(frequent[i]), x) for (i, _), x in zip(names, levels(names)) if i in frequent]) if frequent else F.array(*levels(names))
    rows = scored.select("risk_score", F.filter(held, lambda x: x.isNotNull()).alias("held"))
    pairs = F.flatten(F.transform("held", lambda a: F.transform(F.filter("held", lambda b: b["position"] > a["position"]), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    together = rows.select("risk_score", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_risk_score"))
    together = together.where(F.col("n") >= least_share * n_rows).select("pair.a", "pair.b", "n", "mean_risk_score")
    for side in ("a", "b"):
        part = alone.select(F.struct("position", "variable", "level").alias(side), F.col("mean").alias(f"mean_{side}"))
        together = together.join(F.broadcast(part), side)
    columns = [F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in ("a", "b") for c in ("variable", "level")]
    order = Window.orderBy(F.round("mean_risk_score", 9).desc(), "variable_a", "level_a", "variable_b", "level_b")
    found = together.select(*columns, "n", "mean_risk_score", F.greatest("mean_a", "mean_b").alias("riskier_part"))
    return found.select(F.row_number().over(order).alias("rank"), *found.columns)


def overall_means(scores: DataFrame) -> DataFrame:
    return scores.agg(*[F.avg(m).alias(f"_all_{m}") for m in METRICS])


def segment_performance(scored: DataFrame, scores: DataFrame, segment: Segment | Sequence[Constraint]) -> DataFrame:
    """``(metric, segment_avg, overall_avg, n_segment)``.

    The segment mean is over its register rows (repeats count); the overall
    mean over every scored loan, matched or not. An empty segment gives no rows.
    """
    members = filter_segment(scored, segment)
    seg = members.agg(F.count(F.lit(1)).alias("n_segment"), *[F.avg(m).alias(f"_seg_{m}") for m in METRICS])
    both = seg.crossJoin(overall_means(scores)).where(F.col("n_segment") > 0)
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(f"_seg_{m}").alias("segment_avg"), F.col(f"_all_{m}").alias("overall_avg")) for m in METRICS]
    )
    return both.select(F.inline(entries), "n_segment")


DEFINITION = "segment_id bigint, variable string, niveles array<string>, minimo double, maximo double"


def segment_definitions(spark: SparkSession, segments: dict[int, Segment]) -> DataFrame:
    """Segments as a table with a row per constraint, in the form in which they are saved."""
    rows = [
        (sid, c.variable, list(c.levels) if c.levels else None, None if c.minimum is None else float(c.minimum), None if c.maximum is None else float(c.maximum))
        for sid, segment in segments.items()
        for c in (segment.constraints or [Constraint(None)])
    ]
    return spark.createDataFrame(rows, DEFINITION)


def _conditions(definitions: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """What each constraint asks for: allowed levels in the text form of the variable's type, and a numeric range."""
    variable, levels = F.col("variable"), F.col("niveles")
    wanted = levels
    for kind in {t for t in types.values() if not isinstance(t, StringType)}:
        names = [v for v, t in types.items() if t == kind]
        wanted = F.when(variable.isin(names), F.transform(levels, lambda x: _value_text(x.try_cast(kind), kind))).otherwise(wanted)
    numeric = [v for v, t in types.items() if isinstance(t, NumericType)]
    return definitions.where(variable.isNotNull()).select(
        F.col("segment_id").cast("bigint").alias("segment_id"), "variable", F.array_distinct(wanted).alias("wanted"), "minimo", "maximo",
        F.coalesce(F.size(levels) > 0, F.lit(False)).alias("by_level"),
        (variable.isin(numeric) & (F.col("minimo").isNotNull() | F.col("maximo").isNotNull())).alias("by_range"),
        (~variable.isin(list(types))).alias("unknown"),
    )


def _value_text(value: Column, kind: DataType) -> Column:
    """Text that is equal for equal values (-0.0 equals 0.0)."""
    return (value + F.lit(0).cast(kind) if isinstance(kind, FractionalType) else value).cast("string")


def segment_totals(scored: DataFrame, definitions: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``(segment_id, name...)``: the sum of each of ``sums`` over the rows of every segment that has any.

    Rows with equal values in all constrained variables are added up first and
    then judged together.
    """
    definitions = definitions.select("segment_id", "variable", "niveles", "minimo", "maximo").distinct()
    named = {r[0] for r in definitions.select("variable").distinct().where(F.col("variable").isin(scored.columns)).collect()}
    types = {c: scored.schema[c].dataType for c in scored.columns if c in named}
    conditions = materialize(_conditions(definitions, types).withColumn("condition", F.monotonically_increasing_id()))
    needed = conditions.groupBy("segment_id").agg(F.sum(sum(F.col(c).cast("int") for c in ("by_level", "by_range", "unknown"))).alias("needed"))
    needed = definitions.select(F.col("segment_id").cast("bigint").alias("segment_id")).distinct().join(needed, "segment_id", "left").fillna(0, ["needed"])

    keys = [F.col(c).alias(f"_v{i}") for i, c in enumerate(types)]
    profiles = scored.groupBy(*keys).agg(*[F.sum(x).alias(name) for name, x in sums.items()])
    profiles = materialize(profiles.withColumn("_profile", F.monotonically_increasing_id()))
    entries = [
        F.struct(F.lit(c).alias("variable"), _value_text(F.col(f"_v{i}"), t).alias("level"), (F.col(f"_v{i}") if isinstance(t, NumericType) else F.lit(None)).cast("double").alias("number"))
        for i, (c, t) in enumerate(types.items())
    ]
    values = profiles.select("_profile", F.inline(F.array(*entries))) if entries else profiles.select("_profile", F.lit("").alias("variable"), F.lit("").alias("level"), F.lit(0.0).alias("number")).limit(0)

    levels = conditions.where("by_level").select("segment_id", "condition", "variable", F.explode("wanted").alias("level"))
    met = values.join(levels, ["variable", "level"]).select("_profile", "segment_id")
    # Ranges share few variables, so each is dealt over many tasks.
    deal = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranges = conditions.where("by_range").select("segment_id", "variable", "minimo", "maximo", F.explode(F.sequence(F.lit(0), F.lit(deal - 1))).alias("deal"))
    inside = (F.col("minimo").isNull() | (F.col("number") >= F.col("minimo"))) & (F.col("maximo").isNull() | (F.col("number") <= F.col("maximo")))
    dealt = values.where("number IS NOT NULL").withColumn("deal", F.pmod(F.xxhash64("_profile"), F.lit(deal)).cast("int"))
    met = met.unionByName(dealt.join(ranges, ["variable", "deal"]).where(inside).select("_profile", "segment_id"))

    members = met.groupBy("segment_id", "_profile").agg(F.count(F.lit(1)).alias("met")).join(needed, "segment_id").where("met = needed")
    totals = [F.sum(name).alias(name) for name in sums]
    found = members.join(profiles, "_profile").groupBy("segment_id").agg(*totals)
    everything = profiles.agg(F.count(F.lit(1)).alias("_profiles"), *totals).where("_profiles > 0").drop("_profiles")
    return found.unionByName(needed.where("needed = 0").select("segment_id").crossJoin(F.broadcast(everything)))


def batch_segment_performance(scored: DataFrame, scores: DataFrame, segments: DataFrame | dict[int, Segment]) -> DataFrame:
    """Every segment against the whole portfolio.

    ``segments`` is a table of saved definitions or a dictionary. Returns
    ``(segment_id, metric, segment_avg, overall_avg, n_segment)`` for each segment
    with at least one row.
    """
    if isinstance(segments, dict):
        segments = segment_definitions(scored.sparkSession, segments)
    sums = {"n_segment": F.lit(1)} | {f"_s_{m}": F.col(m).cast("double") for m in METRICS} | {f"_n_{m}": F.col(m).isNotNull().cast("int") for m in METRICS}
    totals = segment_totals(scored, segments, sums).crossJoin(F.broadcast(overall_means(scores)))
    entries = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.try_divide(F.col(f"_s_{m}"), F.col(f"_n_{m}")).alias("segment_avg"), F.col(f"_all_{m}").alias("overall_avg")) for m in METRICS]
    )
    return totals.select("segment_id", F.inline(entries), "n_segment").select("segment_id", "metric", "segment_avg", "overall_avg", "n_segment")


def batch_segment_tests(scored: DataFrame, segments: DataFrame | dict[int, Segment], metric: str = "risk_score") -> DataFrame:
    """Welch two-sample t-test of ``metric`` inside each segment against the rest.

    ``(segment_id, n_segment, n_rest, mean_segment, mean_rest, t_statistic,
    df, p_value)``, also for segments without rows. Segments with fewer than two
    rows on either side, or no variance on both, get null statistics.
    """
    if isinstance(segments, dict):
        segments = segment_definitions(scored.sparkSession, segments)
    x = F.col(metric).cast("double")
    totals = segment_totals(scored, segments, {"n1": x.isNotNull().cast("int"), "s1": x, "ss1": x * x})
    everyone = scored.agg(F.count(x).alias("_n"), F.sum(x).alias("_s"), F.sum(x * x).alias("_ss"))
    ids = segments.select(F.col("segment_id").cast("bigint").alias("segment_id")).distinct()
    long = ids.join(totals, "segment_id", "left").fillna(0, ["n1", "s1", "ss1"]).crossJoin(F.broadcast(everyone))
    n1, n2 = F.col("n1"), F.col("_n") - F.col("n1")
    s2, ss2 = F.col("_s") - F.col("s1"), F.col("_ss") - F.col("ss1")
    m1, m2 = F.try_divide(F.col("s1"), n1), F.try_divide(s2, n2)
    v1 = F.greatest(F.try_divide(F.col("ss1") - n1 * m1 * m1, n1 - 1), F.lit(0.0))
    v2 = F.greatest(F.try_divide(ss2 - n2 * m2 * m2, n2 - 1), F.lit(0.0))
    se2 = v1 / n1 + v2 / n2
    ok = (n1 >= 2) & (n2 >= 2) & (se2 > 0)
    t = F.when(ok, (m1 - m2) / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1)))
    out = long.select("segment_id", n1.cast("bigint").alias("n_segment"), n2.cast("bigint").alias("n_rest"), m1.alias("mean_segment"), m2.alias("mean_rest"), t.alias("t_statistic"), dof.alias("df"))
    p = regularized_beta(F.col("df") / (F.col("df") + F.col("t_statistic") ** 2), F.col("df") / 2.0, F.lit(0.5))
    return out.withColumn("p_value", F.when(F.col("t_statistic").isNotNull(), p))
