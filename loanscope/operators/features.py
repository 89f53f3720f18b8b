"""Feature preparation for the insight and ranking views.

Features are register columns judged against the risk score over the scored
register rows (register rows joined to their loan's score; repeats count).
Everything is computed on one long table with a row per (register row,
feature), so the number of shuffles does not grow with the number of features.

* Numeric features (integers, doubles, booleans read as 1/0, age) are filled
  with the interpolated median of their non-null values.
* Text features are filled with their most frequent value (the smallest in
  code-point order on a tie), or ``'Unknown'`` when all values are null.
* A feature is discrete when it is text or has fewer than 20 distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField, StructType

from loanscope.functions.parsing import numeric_level_text
from loanscope.functions.stats import exact_quantiles
from loanscope.operators.ordering import positions_within
from loanscope.operators.register import attach_scores
from loanscope.operators.scoring import COMPONENTS
from loanscope.sources.tables import materialize

# Register features judged against the risk score, in register order, then age.
DEFAULT_FEATURES = (
    "genero",
    "estadoCivil",
    "personasACargo",
    "nivelEducativo",
    "ocupacion",
    "tipoVivienda",
    "ciudad",
    "departamento",
    "ingresosMensuales",
    "puntajeBuro",
    "montoFinanciado",
    "plazoMeses",
    "tasaMensual",
    "cuotaInicial",
    "marcaMoto",
    "cilindraje",
    "canalVenta",
    "concesionario",
    "licenciaConduccion",
    "clienteNuevo",
    "age",
)
MISSING_TEXT = "Unknown"
DISCRETE_LIMIT = 20
MIN_LEVELS = 2
MAX_LEVELS = 50
BIN_EDGE_TOLERANCE = 1e-8


def feature_kind(df: DataFrame, name: str) -> str | None:
    """'numeric' (booleans included), 'text' (text, dates and times), or None."""
    dt = df.schema[name].dataType
    if isinstance(dt, (NumericType, BooleanType)):
        return "numeric"
    return "text"


def feature_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """A small DataFrame ``(feature, kind, is_boolean)`` describing the features."""
    rows = [(f, feature_kind(df, f), isinstance(df.schema[f].dataType, BooleanType)) for f in features]
    schema = StructType(
        [StructField("feature", StringType(), False), StructField("kind", StringType(), False), StructField("is_boolean", BooleanType(), False)]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def _value_num(df: DataFrame, f: str) -> Column:
    dt = df.schema[f].dataType
    if isinstance(dt, BooleanType):
        return F.col(f).cast("int").cast("double")
    v = F.col(f).cast("double")
    return F.when(~F.isnan(v), v)


def long_features(df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot features to ``(keep..., feature, value_num, value_text)``, one of the two null."""
    entries = []
    for f in features:
        if feature_kind(df, f) == "numeric":
            entries.append(F.struct(F.lit(f).alias("feature"), _value_num(df, f).alias("value_num"), F.lit(None).cast("string").alias("value_text")))
        else:
            entries.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("value_num"), F.col(f).cast("string").alias("value_text")))
    return df.select(*keep, F.inline(F.array(*entries)))


def imputation_values(long: DataFrame, ftable: DataFrame) -> DataFrame:
    """``(feature, kind, fill_numeric, fill_text)`` from the long feature table.

    Medians are exact and distributed; the mode comes from per-value counts
    reduced by a mergeable ``min(struct(-count, value))``.
    """
    medians = exact_quantiles(long, "value_num", [0.5], ["fill_numeric"], by=["feature"])
    counts = long.where(F.col("value_text").isNotNull()).groupBy("feature", "value_text").agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.groupBy("feature").agg(F.min(F.struct((-F.col("_n")).alias("_negn"), F.col("value_text").alias("_v"))).alias("_m"))
    modes = modes.select("feature", F.col("_m._v").alias("_mode"))
    out = ftable.join(medians.select("feature", "fill_numeric"), "feature", "left").join(modes, "feature", "left")
    return out.select(
        "feature",
        "kind",
        F.when(F.col("kind") == "numeric", F.col("fill_numeric")).alias("fill_numeric"),
        F.when(F.col("kind") == "text", F.coalesce(F.col("_mode"), F.lit(MISSING_TEXT))).alias("fill_text"),
    )


def fill_long(long: DataFrame, fills: DataFrame, ftable: DataFrame) -> DataFrame:
    """Fill nulls in the long table and add ``level`` (the value as text).

    ``fills`` and ``ftable`` hold one row per feature and are broadcast.
    """
    meta = fills.join(ftable.select("feature", "is_boolean"), "feature")
    joined = long.join(F.broadcast(meta), "feature")
    value_num = F.when(F.col("kind") == "numeric", F.coalesce("value_num", "fill_numeric"))
    value_text = F.when(F.col("kind") == "text", F.coalesce("value_text", "fill_text"))
    cols = [c for c in long.columns if c not in ("value_num", "value_text")]
    filled = joined.select(*cols, "kind", "is_boolean", value_num.alias("value_num"), value_text.alias("value_text"))
    level = F.coalesce(F.col("value_text"), numeric_level_text(F.col("value_num"), F.col("is_boolean")))
    return filled.withColumn("level", level)


def feature_kinds(filled: DataFrame) -> DataFrame:
    """``(feature, kind, n_distinct, is_discrete)`` over the filled values."""
    distinct = filled.groupBy("feature", "kind", "value_num", "value_text").agg(F.count(F.lit(1)).alias("_c"))
    per = distinct.groupBy("feature", "kind").agg(
        F.count(F.when(F.col("value_num").isNotNull() | F.col("value_text").isNotNull(), F.lit(1))).cast("bigint").alias("n_distinct")
    )
    return per.select("feature", "kind", "n_distinct", ((F.col("kind") == "text") | (F.col("n_distinct") < DISCRETE_LIMIT)).alias("is_discrete"))


def test_features(kinds: DataFrame, max_levels: int | None = MAX_LEVELS) -> DataFrame:
    """Discrete features with 2 to ``max_levels`` levels (no upper limit when None)."""
    cond = F.col("is_discrete") & (F.col("n_distinct") >= MIN_LEVELS)
    if max_levels is not None:
        cond = cond & (F.col("n_distinct") <= max_levels)
    return kinds.where(cond).select("feature")


def ordinal_codes(filled: DataFrame) -> DataFrame:
    """``(feature, level, code)``: text levels sorted by code point, coded 0..k-1."""
    levels = filled.where(F.col("kind") == "text").select("feature", F.col("value_text").alias("level")).distinct()
    ranked = positions_within(levels, ["feature"], ["level"], out="_pos")
    return ranked.select("feature", "level", (F.col("_pos") - 1).cast("int").alias("code"))


def raw_distinct_with_null(long: DataFrame) -> DataFrame:
    """``(feature, n_distinct_raw)``: distinct values before filling, null counting as one."""
    per_value = long.groupBy("feature", "value_num", "value_text").agg(F.count(F.lit(1)).alias("_c"))
    return per_value.groupBy("feature").agg(F.count(F.lit(1)).cast("bigint").alias("n_distinct_raw"))


def quantile_bin_edges(df: DataFrame, col: str, bins: int = 3) -> DataFrame:
    """One row ``_interior``: interior edges of equal-frequency bins of ``col``.

    Edges are the quantiles 0, 1/b, ..., 1; an edge within 1e-8 of its
    predecessor is dropped, so ties can leave fewer bins. Fails (lazily, when
    evaluated) if the values have at most one distinct value.
    """
    probs = [i / bins for i in range(bins + 1)]
    q = exact_quantiles(df, col, probs, [f"_e{i}" for i in range(bins + 1)])
    edges = F.array(*[F.col(f"_e{i}") for i in range(bins + 1)])
    keep = F.array(F.lit(True), *[(F.col(f"_e{i}") - F.col(f"_e{i - 1}")) > BIN_EDGE_TOLERANCE for i in range(1, bins + 1)])
    kept = F.filter(F.arrays_zip(edges.alias("e"), keep.alias("k")), lambda s: s["k"])
    kept = F.transform(kept, lambda s: s["e"])
    interior = F.when(F.size(kept) < 2, F.raise_error(F.lit("cannot bin a target with at most one distinct value"))).otherwise(
        F.slice(kept, 2, F.size(kept) - 2)
    )
    return q.select(interior.alias("_interior"))


def bin_by_edges(value: Column, interior: Column) -> Column:
    """Number of interior edges less than or equal to the value (null stays null)."""
    return F.when(value.isNotNull(), F.size(F.filter(interior, lambda e: e <= value))).cast("int")


def with_score_bin(df: DataFrame, edges_source: DataFrame, score: str = "risk_score", bins: int = 3, name: str = "score_bin") -> DataFrame:
    """Add equal-frequency bins of ``score``, edges computed over ``edges_source``."""
    edges = quantile_bin_edges(edges_source, score, bins)
    return df.crossJoin(F.broadcast(edges)).withColumn(name, bin_by_edges(F.col(score), F.col("_interior"))).drop("_interior")


# Column-wise (wide) forms of the preparation steps, for callers holding one
# column per feature. They share the long-table machinery above.


def _one_row_per_feature_values(values: DataFrame, value_col: str, cols: Sequence[str]) -> DataFrame:
    """Pivot ``(feature, value)`` (one row per feature) into one row, one column per feature."""
    return values.agg(*[F.max(F.when(F.col("feature") == c, F.col(value_col))).alias(f"_fill_{i}") for i, c in enumerate(cols)])


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill numeric nulls with each column's interpolated median (as DOUBLE).

    An all-null column stays null. Booleans are read as 1/0.
    """
    cols = list(cols)
    long = long_features(df, cols, [])
    med = exact_quantiles(long, "value_num", [0.5], ["_m"], by=["feature"])
    fills = F.broadcast(_one_row_per_feature_values(med, "_m", cols))
    joined = df.crossJoin(fills)
    out = []
    for c in df.columns:
        if c in cols:
            i = cols.index(c)
            out.append(F.coalesce(_value_num(df, c), F.col(f"_fill_{i}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def impute_mode(df: DataFrame, cols: Sequence[str], fallback: str = MISSING_TEXT) -> DataFrame:
    """Fill text nulls with each column's most frequent value (smallest on a tie), else ``fallback``."""
    cols = list(cols)
    long = long_features(df.select(*[F.col(c).cast("string").alias(c) for c in cols]), cols, [])
    counts = long.where(F.col("value_text").isNotNull()).groupBy("feature", "value_text").agg(F.count(F.lit(1)).alias("_n"))
    modes = counts.groupBy("feature").agg(F.min(F.struct((-F.col("_n")).alias("_negn"), F.col("value_text").alias("_v"))).alias("_m"))
    fills = F.broadcast(_one_row_per_feature_values(modes.select("feature", F.col("_m._v").alias("_mode")), "_mode", cols))
    joined = df.crossJoin(fills)
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.coalesce(F.col(c).cast("string"), F.col(f"_fill_{cols.index(c)}"), F.lit(fallback)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def quantile_bin(df: DataFrame, col: str, bins: int = 3) -> DataFrame:
    """Add ``<col>_binned``: equal-frequency bins numbered from 0 (fails for a constant column)."""
    return with_score_bin(df, df, score=col, bins=bins, name=f"{col}_binned")


def ordinal_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace text columns by the code of their level in sorted text order (0..k-1)."""
    cols = list(cols)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cols])))
    levels = long.where(F.col("level").isNotNull()).distinct()
    codes = positions_within(levels, ["feature"], ["level"], out="_pos").select("feature", "level", (F.col("_pos") - 1).cast("int").alias("_code"))
    out = df
    for c in cols:
        table = codes.where(F.col("feature") == c).select(F.col("level").alias(f"_lv_{c}"), F.col("_code").alias(f"_code_{c}"))
        out = out.join(table, out[c].cast("string") == table[f"_lv_{c}"], "left").drop(f"_lv_{c}")
        out = out.withColumn(c, F.col(f"_code_{c}")).drop(f"_code_{c}")
    return out.select(*df.columns)


def classify_features(df: DataFrame, cols: Sequence[str], mode: str = "ranker") -> DataFrame:
    """``(feature, kind, n_distinct, is_discrete)``.

    ``mode='ranker'`` counts distinct values before imputation with null as a
    value; ``mode='insights'`` counts distinct values after imputation.
    Text features are always discrete; numeric ones below 20 distinct values.
    """
    cols = list(cols)
    ftable = feature_table(df, cols)
    long = long_features(df, cols, [])
    if mode == "insights":
        filled = fill_long(long, imputation_values(long, ftable), ftable)
        return feature_kinds(filled)
    if mode != "ranker":
        raise ValueError("mode must be 'ranker' or 'insights'")
    raw = raw_distinct_with_null(long)
    joined = ftable.join(raw, "feature", "left")
    n = F.coalesce(F.col("n_distinct_raw"), F.lit(0)).cast("bigint")
    return joined.select("feature", "kind", n.alias("n_distinct"), ((F.col("kind") == "text") | (n < DISCRETE_LIMIT)).alias("is_discrete"))


LONG_KEEP = ("numeroCredito", "_row_id", "risk_score") + COMPONENTS


@dataclass
class Prepared:
    """Scored register rows and their feature tables, ready for statistics."""

    scored: DataFrame
    ftable: DataFrame
    long: DataFrame
    fills: DataFrame
    filled: DataFrame


def prepare_features(scored: DataFrame, features: Sequence[str] = DEFAULT_FEATURES, checkpoint=None) -> Prepared:
    """Long feature tables of scored register rows: raw, fill values and filled.

    ``scored`` holds register rows joined to their scores (with ``_row_id``,
    a stable row identity). The scored rows and the filled table feed many
    statistics, so both are materialised once (``checkpoint``, default the
    shared checkpoint folder).
    """
    keep = checkpoint or materialize
    scored = keep(scored)
    features = [f for f in features if f in scored.columns]
    ftable = feature_table(scored, features)
    cols = [c for c in LONG_KEEP if c in scored.columns]
    long = long_features(scored, features, cols)
    fills = imputation_values(long, ftable)
    filled = keep(fill_long(long, fills, ftable))
    return Prepared(scored, ftable, long, fills, filled)


def prepare_insight_features(
    loans: DataFrame,
    scores: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    target: str = "risk_score",
    bins: int | None = None,
    key: str = "numeroCredito",
) -> DataFrame:
    """Wide insight matrix: register rows joined to scores, the key and the
    target never used as features, numeric features median-filled, text (and
    dates, as text) mode-filled, and optionally ``<target>_binned``."""
    joined = attach_scores(loans, scores, key)
    features = [f for f in features if f in joined.columns and f not in (key, target)]
    numeric = [f for f in features if feature_kind(joined, f) == "numeric"]
    text = [f for f in features if f not in numeric]
    out = impute_mode(impute_median(joined, numeric), text) if text else impute_median(joined, numeric)
    out = out.select(key, *features, target)
    return quantile_bin(out, target, bins) if bins else out


def prepare_mi_features(
    loans: DataFrame,
    scores: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    checkpoint=None,
    mode: str = "ranker",
) -> DataFrame:
    """All-numeric long matrix for MI ranking: ``(numeroCredito, _row_id, feature,
    value, is_discrete, risk_score)``; text coded in sorted order, discrete when
    text or fewer than 20 raw distinct values (null counted). Dates are skipped."""
    rows = loans if "_row_id" in loans.columns else loans.withColumn("_row_id", F.monotonically_increasing_id())
    scored = attach_scores(rows, scores)
    usable = [f for f in features if f in scored.columns and isinstance(scored.schema[f].dataType, (NumericType, BooleanType, StringType))]
    return mi_matrix(prepare_features(scored, usable, checkpoint), mode)


def mi_matrix(p: Prepared, mode: str = "ranker") -> DataFrame:
    """The MI matrix from prepared feature tables.

    ``mode='ranker'`` counts a numeric feature's distinct values before
    filling (null counted as one); ``mode='insights'`` counts them after.
    """
    codes = ordinal_codes(p.filled)
    if mode == "insights":
        kinds = feature_kinds(p.filled).select("feature", "is_discrete")
    elif mode == "ranker":
        raw = raw_distinct_with_null(p.long)
        kinds = p.ftable.join(raw, "feature", "left").select(
            "feature", ((F.col("kind") == "text") | (F.col("n_distinct_raw") < DISCRETE_LIMIT)).alias("is_discrete")
        )
    else:
        raise ValueError("mode must be 'ranker' or 'insights'")
    # Numeric rows have no level to look up; the row id as their key spreads them over all tasks.
    lookup = F.when(F.col("kind") == "text", F.col("feature")).otherwise(F.col("_row_id").cast("string"))
    levels = codes.select(F.col("feature").alias("_lookup"), F.col("level").alias("_level"), "code")
    coded = p.filled.withColumn("_key", lookup).join(levels, (F.col("_key") == F.col("_lookup")) & (F.col("value_text") == F.col("_level")), "left")
    value = F.when(F.col("kind") == "text", F.col("code").cast("double")).otherwise(F.col("value_num"))
    rows = coded.select("numeroCredito", "_row_id", "feature", value.alias("value"), "risk_score")
    return rows.join(F.broadcast(kinds), "feature")
