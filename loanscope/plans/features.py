"""Feature insight jobs: imputation, feature kinds, correlation, group tests.

The scored register and the filled long feature table feed many statistics
in one job, so they are checkpointed to the shared folder once per job
(cutting lineage and surviving executor loss) instead of being recomputed
from the ledger for every statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import association as assoc
from loanscope.operators import features as feat
from loanscope.operators import register as reg
from loanscope.plans.common import AS_OF, register_table, scores_once
from loanscope.sources.tables import materialize

Prepared = feat.Prepared
checkpointed = materialize


def scored_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows with age, a stable row id and their loan's score."""
    loans = register_table(spark, data_dir).withColumn("_row_id", F.monotonically_increasing_id())
    return reg.attach_scores(reg.derive_age(loans, as_of=AS_OF), scores_once(spark, data_dir))


def prepare(spark: SparkSession, data_dir: str, features=feat.DEFAULT_FEATURES) -> Prepared:
    """Scored register rows and filled feature tables, materialised once per job."""
    return feat.prepare_features(scored_register_rows(spark, data_dir), features, checkpoint=checkpointed)


def _with_bins(p: Prepared) -> DataFrame:
    return feat.with_score_bin(p.filled, p.scored.select("risk_score"))


def _test_features(p: Prepared, max_levels=feat.MAX_LEVELS) -> DataFrame:
    """The features to test, as a small local table (one row per feature)."""
    names = sorted(r[0] for r in feat.test_features(feat.feature_kinds(p.filled), max_levels).collect())
    return p.filled.sparkSession.createDataFrame([(n,) for n in names], "feature string")


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values of the register features: median (numeric) or mode (text)."""
    return prepare(spark, data_dir).fills


def feature_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete or continuous, with the number of distinct filled values."""
    return feat.feature_kinds(prepare(spark, data_dir).filled)


def insight_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled features beside the raw score, one row per (register row, feature)."""
    f = prepare(spark, data_dir).filled
    return f.select("numeroCredito", "feature", "value_num", "value_text", "risk_score")


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the text feature levels in code-point order."""
    return feat.ordinal_codes(prepare(spark, data_dir).filled)


def score_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three equal-frequency bins of the score over the scored register rows, per loan."""
    scored = scored_register_rows(spark, data_dir)
    per_loan = scored.select(F.col("numeroCredito").alias("credito"), "risk_score").distinct()
    return feat.with_score_bin(per_loan, scored.select("risk_score")).select("credito", "risk_score", "score_bin")


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features ranked by the strength of their correlation with the score."""
    return assoc.correlation_ranking(prepare(spark, data_dir).filled)


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and 95% band of the score on each ranked numeric feature."""
    p = prepare(spark, data_dir)
    return assoc.linear_trend(p.filled, assoc.correlation_ranking(p.filled))


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score box statistics per level of every discrete feature with 2 to 50 levels."""
    p = prepare(spark, data_dir)
    return assoc.grouped_box_stats(p.filled, _test_features(p))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feature level and score bin, zero cells included."""
    p = prepare(spark, data_dir)
    return assoc.contingency_table(_with_bins(p), _test_features(p))


def _chi(p: Prepared, tested: DataFrame | None = None) -> DataFrame:
    tested = tested if tested is not None else _test_features(p)
    return assoc.chi_square_with_shape(assoc.contingency_table(_with_bins(p), tested))


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence test of each discrete feature and the score bin."""
    return _chi(prepare(spark, data_dir)).select("feature", "statistic", "dof", "p_value")


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected Cramer's V of each discrete feature and the score bin."""
    return assoc.cramers_v(_chi(prepare(spark, data_dir)))


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of the raw score across the levels of each discrete feature."""
    p = prepare(spark, data_dir)
    return assoc.anova_oneway(p.filled, _test_features(p))


def insight_cells(p: Prepared, bins: int = 3) -> DataFrame:
    """Counts and score moments per feature, value and score bin: all the tests below are made from these."""
    return checkpointed(assoc.feature_cells(feat.with_score_bin(p.filled, p.scored.select("risk_score"), bins=bins)))


def tests_from_cells(cells: DataFrame) -> DataFrame:
    """ANOVA and chi-square of every discrete feature with 2 to 50 levels."""
    names = sorted(r[0] for r in feat.test_features(feat.feature_kinds(cells)).collect())
    tested = cells.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return assoc.group_tests(assoc.cell_anova(cells, tested), assoc.chi_square_with_shape(assoc.cell_contingency(cells, tested)))


def group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA on the raw score and chi-square with V on the binned score, per discrete feature."""
    return tests_from_cells(insight_cells(prepare(spark, data_dir)))


def feature_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and group tests of every feature in one table."""
    cells = insight_cells(prepare(spark, data_dir))
    pearson = assoc.cell_correlations(cells).select(
        "feature",
        F.lit("Pearson").alias("analysis"),
        F.col("pearson").alias("statistic"),
        F.lit(None).cast("double").alias("p_value"),
        F.lit(None).cast("double").alias("cramers_v"),
    )
    tests = tests_from_cells(cells).select("feature", F.col("test").alias("analysis"), "statistic", "p_value", "cramers_v")
    return pearson.unionByName(tests)


def level_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and components per level of every discrete feature."""
    p = prepare(spark, data_dir)
    names = sorted(r[0] for r in feat.feature_kinds(p.filled).where("is_discrete").select("feature").collect())
    return assoc.level_means(p.filled, spark.createDataFrame([(n,) for n in names], "feature string"))
