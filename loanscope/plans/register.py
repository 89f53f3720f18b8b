"""Jobs joining the loan register to the scores, and segment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import register as reg
from loanscope.operators import segments as seg
from loanscope.operators.scoring import COMPONENTS
from loanscope.plans.common import register_table, scored_register_full, scores, scores_once
from loanscope.sources.tables import SEGMENTS, materialize, read_table

SCORED_REGISTER_COLUMNS = ("numeroCredito", "source_file", "age", "risk_score") + COMPONENTS

# Young delivery and moto-taxi riders.
YOUNG_RIDERS = seg.Segment(
    [
        seg.Constraint("ocupacion", ["DOMICILIARIO", "MOTOTAXISTA"]),
        seg.Constraint("age", None, 18, 29),
    ]
)


def scored_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows (with age) joined to their loan's score and components."""
    return scored_register_full(spark, data_dir).select(*SCORED_REGISTER_COLUMNS)


def unmatched_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored loans without a register row."""
    return reg.unmatched_scores(scores(spark, data_dir), register_table(spark, data_dir)).select("credito", "risk_score")


def unscored_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows whose id matches no scored loan."""
    return reg.unscored_rows(register_table(spark, data_dir), scores(spark, data_dir)).select("numeroCredito", "source_file")


def segment_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables offered for segment definitions: age first, then text or few-valued columns."""
    return seg.segment_variables(scored_register_full(spark, data_dir), register_table(spark, data_dir).columns)


def segment_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choosable levels of each segment variable and the age range."""
    scored = materialize(scored_register_full(spark, data_dir))
    variables = [r["variable"] for r in seg.segment_variables(scored, register_table(spark, data_dir).columns).collect()]
    return seg.segment_domains(scored, variables)


def segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored register rows of young delivery and moto-taxi riders."""
    members = seg.filter_segment(scored_register_full(spark, data_dir), YOUNG_RIDERS)
    return members.select("numeroCredito", "source_file", "age", "ocupacion", "risk_score")


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Young riders' mean score and components against the whole portfolio."""
    s = scores_once(spark, data_dir)
    return seg.segment_performance(scored_register_full(spark, data_dir, s), s, YOUNG_RIDERS)


def batch_segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved segment compared with the whole portfolio in one run."""
    s = scores_once(spark, data_dir)
    return seg.batch_segment_performance(scored_register_full(spark, data_dir, s), s, read_table(spark, data_dir, SEGMENTS))


def risky_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of two register levels held by at least 1% of the scored rows, riskiest first."""
    scored = materialize(scored_register_full(spark, data_dir))
    offered = seg.segment_variables(scored, register_table(spark, data_dir).columns).orderBy("position").collect()
    return seg.risky_segments(scored, [r["variable"] for r in offered if r["variable"] != "age"])
