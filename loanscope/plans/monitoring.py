"""Portfolio monitoring jobs built on the scores: branch workbooks and scenario stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators import distribution as dist
from loanscope.operators import scoring
from loanscope.operators.ordering import positions_within
from loanscope.plans.common import ledger, scores, scores_once
from loanscope.sources.tables import SCENARIOS, read_table


def workbook_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded workbook: how many scored loans it carries, their mean
    portfolio score, and how many of them are high IQR outliers.

    Loans are scored over the whole portfolio; a loan listed in several
    workbooks (a fleet credit line) counts in each of them.
    """
    s = scores_once(spark, data_dir)
    high = dist.outliers_iqr(s, "risk_score", keep=["credito"]).where(F.col("side") == "high").select("credito", F.lit(1).alias("_high"))
    pairs = scoring.filter_category(ledger(spark, data_dir)).groupBy("source_file", "credito").agg(F.count(F.lit(1)).alias("_lines"))
    rows = pairs.join(s.select("credito", "risk_score"), pairs["credito"].eqNullSafe(s["credito"])).drop(s["credito"])
    rows = rows.join(high, rows["credito"].eqNullSafe(high["credito"]), "left").drop(high["credito"])
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_loans"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.count("_high").cast("bigint").alias("n_high"),
        (F.count("_high") / F.count(F.lit(1))).alias("share_high"),
    )


# Identifier of the default scoring inside the scenario computation.
BASE_ID = -(2**63)


def scenario_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario: Spearman rank correlation of its loan scores with the
    default scoring (grace 5 days; weights 0.4, 0.4, 0.2, 0), to show which
    parameter sets reorder the portfolio. Ties take their average rank; a
    scenario whose scores are all equal gets a null correlation.
    """
    led = ledger(spark, data_dir)
    scenarios = read_table(spark, data_dir, SCENARIOS)
    # The default scoring rides along as one more scenario, so the ledger is
    # aggregated once for all of them.
    default = spark.createDataFrame(
        [(BASE_ID, 5, 0.4, 0.4, 0.2, 0.0)], "escenario_id bigint, diasGracia int, pesoMora double, pesoCobertura double, pesoSaldo double, pesoCobranza double"
    )
    cols = ["escenario_id", "diasGracia", "pesoMora", "pesoCobertura", "pesoSaldo", "pesoCobranza"]
    both = scoring.scenario_scores(led, scenarios.select(*cols).unionByName(default)).select("escenario_id", "credito", "risk_score")
    scen = both.where(F.col("escenario_id") != BASE_ID)
    base = both.where(F.col("escenario_id") == BASE_ID).select("credito", F.col("risk_score").alias("_base"))
    paired = scen.join(base, scen["credito"].eqNullSafe(base["credito"])).drop(base["credito"])

    def average_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
        pos = positions_within(df, ["escenario_id"], [value], out="_pos")
        avg = pos.groupBy("escenario_id", value).agg(F.avg("_pos").alias(out))
        return pos.join(avg, ["escenario_id", value]).drop("_pos")

    ranked = average_ranks(average_ranks(paired, "risk_score", "_r"), "_base", "_rb")
    corr = F.try_divide(F.covar_samp("_r", "_rb"), F.stddev_samp("_r") * F.stddev_samp("_rb"))
    return ranked.groupBy("escenario_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_loans"), corr.alias("spearman"))


def segment_comparison_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved segment's scores against the rest of the scored register
    rows: Welch t statistic, degrees of freedom and two-sided p-value, so a
    segment's difference from the portfolio can be judged, not only read."""
    from loanscope.operators import segments as seg
    from loanscope.plans.common import scored_register_full
    from loanscope.sources.tables import SEGMENTS

    scored = scored_register_full(spark, data_dir, scores_once(spark, data_dir))
    return seg.batch_segment_tests(scored, read_table(spark, data_dir, SEGMENTS))


def workbook_drift(spark: SparkSession, data_dir: str, bins: int = 3) -> DataFrame:
    """Per workbook and score class (equal-frequency classes over all scored
    loans): the workbook's loans in the class, their share of the workbook,
    and the class's share of the whole portfolio."""
    from loanscope.operators.features import with_score_bin

    s = scores_once(spark, data_dir).select("credito", "risk_score")
    binned = with_score_bin(s, s, bins=bins)
    total = binned.groupBy("score_bin").agg(F.count(F.lit(1)).alias("_k")).crossJoin(F.broadcast(binned.agg(F.count(F.lit(1)).alias("_all"))))
    portfolio = total.select("score_bin", (F.col("_k") / F.col("_all")).alias("portfolio_share"))
    pairs = scoring.filter_category(ledger(spark, data_dir)).groupBy("source_file", "credito").agg(F.count(F.lit(1)).alias("_lines"))
    rows = pairs.join(binned, pairs["credito"].eqNullSafe(binned["credito"])).drop(binned["credito"])
    per = rows.groupBy("source_file", "score_bin").agg(F.count(F.lit(1)).cast("bigint").alias("n_loans"))
    per_wb = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_wb"))
    out = per.join(per_wb, "source_file").join(F.broadcast(portfolio), "score_bin")
    return out.select("source_file", "score_bin", "n_loans", (F.col("n_loans") / F.col("_wb")).alias("share"), "portfolio_share")
