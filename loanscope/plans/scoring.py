"""Scoring jobs over the payment ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import cleaning, scoring
from loanscope.plans.common import ledger, scores
from loanscope.sources.sinks import write_scores, write_table
from loanscope.sources.tables import SCENARIOS, new_run_dir, read_table


def risk_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-loan raw components from the motorcycle rows of the ledger."""
    return scoring.risk_components(ledger(spark, data_dir))


def risk_scores(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Flagship job: score every motorcycle loan and write the scores table.

    Refuses a ledger missing required columns (naming all of them) or
    without motorcycle rows. Returns the written table.
    """
    path = output_path or f"{new_run_dir(spark, 'risk_scores')}/scores"
    write_scores(scores(spark, data_dir), path)
    return spark.read.parquet(path)


def scaled_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four components min-max scaled across the scored portfolio (coverage not inverted)."""
    comps = scoring.risk_components(ledger(spark, data_dir))
    scaled = scoring.minmax_scale(comps, scoring.COMPONENTS)
    return scaled.select("credito", *[f"{c}_scaled" for c in scoring.COMPONENTS])


def instalment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late (grace 5 days) and collection flags of every motorcycle ledger line."""
    return scoring.flag_instalments(scoring.filter_category(ledger(spark, data_dir)))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the thirteen required ledger columns are present."""
    return cleaning.check_required_columns(spark, ledger(spark, data_dir))


def coerce_ledger(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Type the text ledger once and write it as a table; returns the written table."""
    typed = cleaning.coerce_ledger(ledger(spark, data_dir))
    path = output_path or f"{new_run_dir(spark, 'typed_ledger')}/cuotas_typed"
    write_table(typed, path)
    return spark.read.parquet(path)


def ledger_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, unparseable and valid cells per ledger date and amount column."""
    return cleaning.coercion_report(ledger(spark, data_dir))


def workbook_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coercion report per uploaded workbook, to send back to branches."""
    return cleaning.coercion_report(ledger(spark, data_dir), by=["source_file"])


def grace_period_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late motorcycle lines and mean late ratio for grace periods 0 to 30 days."""
    return scoring.grace_sensitivity(ledger(spark, data_dir))


def risk_scores_per_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook scored as its own portfolio, all workbooks in one job."""
    return scoring.risk_scores(ledger(spark, data_dir), by=["source_file"], validate=False)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio rescored under every saved grace period and weight set."""
    s = scoring.scenario_scores(ledger(spark, data_dir), read_table(spark, data_dir, SCENARIOS))
    return s.select("escenario_id", "credito", "risk_score", "late_payment_ratio")
