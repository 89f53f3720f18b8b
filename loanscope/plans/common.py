"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import register as reg
from loanscope.operators import scoring
from loanscope.sources.tables import LEDGER, REGISTER, materialize, read_table


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER)


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTER)


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-parameter risk scores of the whole ledger."""
    return scoring.risk_scores(ledger(spark, data_dir))


# Reporting date against which borrower ages are measured.
AS_OF = "2025-07-01 00:00:00"


def scores_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores, materialised in the shared folder for jobs that read them in
    several branches, so the ledger is scanned once per job."""
    return materialize(scores(spark, data_dir))


def register_with_age(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The register with derived ``age`` (median-filled, whole years at ``as_of``)."""
    return reg.derive_age(register_table(spark, data_dir), as_of=as_of)


def scored_register_full(spark: SparkSession, data_dir: str, score_table: DataFrame | None = None) -> DataFrame:
    """Register rows (every column plus age) joined to their loan's scores."""
    return reg.attach_scores(register_with_age(spark, data_dir), score_table if score_table is not None else scores(spark, data_dir))
