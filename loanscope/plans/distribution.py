"""Score distribution and outlier jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions.stats import exact_quantiles
from loanscope.operators import distribution as dist
from loanscope.operators import register as reg
from loanscope.operators import scoring
from loanscope.plans.common import ledger, register_table, scores, scores_once
from loanscope.sources.sinks import read_outlier_details, write_outlier_details
from loanscope.sources.tables import SCENARIOS, new_run_dir, read_table

SCORE_AND_COMPONENTS = ("risk_score",) + scoring.COMPONENTS
APPROX_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
DETAIL_COLUMNS = (
    "side",
    "numeroCredito",
    "source_file",
    "nombreCliente",
    "risk_score",
) + scoring.COMPONENTS


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the score and its four raw components."""
    return dist.describe_numeric(scores(spark, data_dir), SCORE_AND_COMPONENTS)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the risk score, empty bins included."""
    return dist.histogram(scores(spark, data_dir), "risk_score", 20)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the risk score at 200 points."""
    return dist.kernel_density(scores(spark, data_dir), "risk_score", 200)


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the risk score."""
    return dist.box_stats(scores(spark, data_dir), "risk_score").select(
        "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers"
    )


def score_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans beyond 1.5 IQR from the quartiles, tagged low or high, with the bounds."""
    return dist.outliers_iqr(scores(spark, data_dir), "risk_score", keep=["credito", "risk_score"])


def score_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans beyond three sample standard deviations from the mean score."""
    return dist.outliers_zscore(scores(spark, data_dir), "risk_score", keep=["credito", "risk_score"])


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and describe the low and the high IQR outliers separately."""
    return dist.outlier_summary(score_outliers_iqr(spark, data_dir), "risk_score")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch percentiles of the score (rank error at most 0.01% of n)."""
    return dist.approx_quantiles(scores(spark, data_dir), "risk_score", APPROX_PROBS)


def approx_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outliers of the score from sketch quartiles."""
    return dist.approx_outliers_iqr(scores(spark, data_dir), "risk_score", keep=["credito", "risk_score"])


def _export_details(spark: SparkSession, data_dir: str, method, job: str) -> DataFrame:
    s = scores_once(spark, data_dir)
    outliers = method(s, "risk_score", keep=["credito", "risk_score"])
    loans = register_table(spark, data_dir)
    details = reg.outlier_details(loans, outliers, s, keep=("numeroCredito", "source_file", "nombreCliente"))
    path = f"{new_run_dir(spark, job)}/details"
    details = details.select(*DETAIL_COLUMNS)
    write_outlier_details(details, path)
    return read_outlier_details(spark, path, schema=details.schema).select(*DETAIL_COLUMNS)


def outlier_details_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register details of IQR outlier loans, each side written as its own output."""
    return _export_details(spark, data_dir, dist.outliers_iqr, "outlier_details_iqr")


def outlier_details_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register details of three-sigma outlier loans, each side written as its own output."""
    return _export_details(spark, data_dir, dist.outliers_zscore, "outlier_details_zscore")


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario: score range, mean and the number of low and high IQR outliers."""
    s = scoring.scenario_scores(ledger(spark, data_dir), read_table(spark, data_dir, SCENARIOS))
    base = s.groupBy("escenario_id").agg(
        F.count("*").alias("n_loans"),
        F.avg("risk_score").alias("mean"),
        F.min("risk_score").alias("min"),
        F.max("risk_score").alias("max"),
    )
    q = exact_quantiles(s, "risk_score", [0.25, 0.75], ["q1", "q3"], by=["escenario_id"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("escenario_id", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    flagged = s.join(fences, on="escenario_id").groupBy("escenario_id").agg(
        F.count_if(F.col("risk_score") < F.col("_lo")).alias("n_low"),
        F.count_if(F.col("risk_score") > F.col("_hi")).alias("n_high"),
    )
    return base.join(flagged, on="escenario_id", how="left").select(
        "escenario_id", "n_loans", "mean", "min", "max",
        F.coalesce("n_low", F.lit(0)).cast("bigint").alias("n_low"),
        F.coalesce("n_high", F.lit(0)).cast("bigint").alias("n_high"),
    )
