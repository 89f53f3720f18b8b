"""Scoring, outliers, score classes and the feature and segment views under the caller's settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import association, distribution, features, mutual_info, scoring, segments
from loanscope.operators.register import attach_scores
from loanscope.plans.common import ledger, register_table, register_with_age
from loanscope.sources.tables import materialize


@dataclass(frozen=True)
class Settings:
    """What an analyst may set for a run; weights need not sum to 1."""

    grace_days: int = scoring.DEFAULT_GRACE_DAYS
    late_weight: float = scoring.DEFAULT_WEIGHTS["late_payment_ratio"]
    coverage_weight: float = scoring.DEFAULT_WEIGHTS["payment_coverage_ratio"]
    balance_weight: float = scoring.DEFAULT_WEIGHTS["outstanding_balance_ratio"]
    collection_weight: float = scoring.DEFAULT_WEIGHTS["collection_activity_count"]
    z_threshold: float = 3.0
    score_bins: int = 3

    @property
    def weights(self) -> dict[str, float]:
        return dict(zip(scoring.COMPONENTS, (self.late_weight, self.coverage_weight, self.balance_weight, self.collection_weight)))


# Longer grace, more weight on lateness and collections, and finer classes.
COLLECTIONS_VIEW = Settings(10, 0.5, 0.2, 0.2, 0.1, 2.0, 5)


def settings_run(spark: SparkSession, data_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Every scored loan's score, outlier side and score class.

    ``side`` is null for loans that are no outliers. Class edges are taken over
    the register rows of scored loans; loans outside the register have no class.
    """
    scores = materialize(scoring.risk_scores(ledger(spark, data_dir), settings.grace_days, settings.weights).select("credito", "risk_score"))
    listed = register_table(spark, data_dir).groupBy(F.col("numeroCredito").alias("_listed")).agg(F.count(F.lit(1)).alias("_rows"))
    bounds = distribution.zscore_bounds(scores, "risk_score", settings.z_threshold)
    side = F.when(F.col("risk_score") < F.col("lower_bound"), "low").when(F.col("risk_score") > F.col("upper_bound"), "high")
    loans = materialize(
        scores.join(F.broadcast(bounds), how="left").join(listed, F.col("credito") == F.col("_listed"), "left").select("credito", "risk_score", side.alias("side"), "_rows")
    )
    if loans.where("_rows IS NOT NULL").isEmpty():
        return loans.select("credito", "risk_score", "side", F.lit(None).cast("int").alias("score_bin"))
    repeated = loans.where("_rows IS NOT NULL").select("risk_score", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    binned = features.with_score_bin(loans, repeated, bins=settings.score_bins)
    return binned.select("credito", "risk_score", "side", F.when(F.col("_rows").isNotNull(), F.col("score_bin")).alias("score_bin"))


def custom_settings_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings run as the collections team reads the portfolio."""
    return settings_run(spark, data_dir, COLLECTIONS_VIEW)


@dataclass(frozen=True)
class Analysis:
    """What an analyst may set for the insight, ranking and segment views together.

    The views read the scores of ``settings``. ``insight_bins`` and ``ranking_bins``
    cut the score into 2 to 10 classes of equal frequency; None keeps the raw score.
    """

    settings: Settings = Settings()
    features: tuple[str, ...] = features.DEFAULT_FEATURES
    insight_bins: int | None = None
    ranking_bins: int | None = None
    segment: tuple[segments.Constraint, ...] = ()

    def __post_init__(self):
        for bins in (self.insight_bins, self.ranking_bins):
            if bins is not None and not 2 <= bins <= 10:
                raise ValueError("a view takes 2 to 10 score bins, or none for the raw score")


# Digital and trade-fair customers of middle age, seen with the collections team's scores.
FIELD_SALES_VIEW = Analysis(
    COLLECTIONS_VIEW,
    ("ocupacion", "ciudad", "personasACargo", "ingresosMensuales", "puntajeBuro"),
    ranking_bins=5,
    segment=(segments.Constraint("canalVenta", ("DIGITAL", "FERIA")), segments.Constraint("age", None, 25, 45)),
)


def analysis_run(spark: SparkSession, data_dir: str, analysis: Analysis = Analysis()) -> DataFrame:
    """Insights, ranking and segment performance from one scoring.

    ``(part, name, pearson, anova, p_value, mi, segment_avg, overall_avg, n_segment)``:
    part ``feature`` has a row per chosen feature, part ``segment`` one per metric.
    Columns of the other part, and statistics that a feature doesn't have, are null.
    """
    chosen = analysis.settings
    scores = materialize(scoring.risk_scores(ledger(spark, data_dir), chosen.grace_days, chosen.weights))
    loans = register_with_age(spark, data_dir).withColumn("_row_id", F.monotonically_increasing_id())
    prepared = features.prepare_features(attach_scores(loans, scores), analysis.features)

    filled, target = prepared.filled, "risk_score"
    if analysis.insight_bins:
        filled = features.with_score_bin(filled, prepared.scored.select("risk_score"), bins=analysis.insight_bins, name="_class")
        filled, target = filled.withColumn("_class", F.col("_class").cast("double")), "_class"
    tested = features.test_features(features.feature_kinds(filled))
    anova = association.anova_oneway(filled, tested, target).select("feature", F.col("statistic").alias("anova"), "p_value")
    ranking = mutual_info.rank_matrix_mi(materialize(features.mi_matrix(prepared)), prepared.scored, analysis.ranking_bins)
    by_feature = prepared.ftable.select("feature")
    for part in (association.correlation_ranking(filled, target).drop("rank"), anova, ranking.select("feature", "mi")):
        by_feature = by_feature.join(part, "feature", "left")
    segment = segments.segment_performance(prepared.scored, scores, analysis.segment)
    return by_feature.select(F.lit("feature").alias("part"), F.col("feature").alias("name"), "pearson", "anova", "p_value", "mi").unionByName(
        segment.withColumnRenamed("metric", "name").withColumn("part", F.lit("segment")), allowMissingColumns=True
    )


def custom_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis run as the field sales team reads the portfolio."""
    return analysis_run(spark, data_dir, FIELD_SALES_VIEW)
