"""Upload check job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import ingest
from loanscope.plans.common import ledger, register_table
from loanscope.sources.tables import UPLOADS, read_table


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded workbook: ledger, motorcycle, loan, register and birth-date counts."""
    return ingest.ingest_report(read_table(spark, data_dir, UPLOADS), ledger(spark, data_dir), register_table(spark, data_dir))
