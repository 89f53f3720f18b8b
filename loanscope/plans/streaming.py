"""Streaming and incremental jobs over the ledger.

Each takes a ``work_dir``. Given the same one again, in any session, a job goes
on where it stopped; without one it starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.plans.common import ledger
from loanscope.sources.tables import ARRIVALS, LEDGER, UPLOADS, new_run_dir, read_table, table_path
from loanscope.streaming import alerts, collections
from loanscope.streaming import scoring as st
from loanscope.streaming.versions import Versions


def _run_stream(spark: SparkSession, data_dir: str, produce: str, work_dir: str | None) -> DataFrame:
    run = work_dir or new_run_dir(spark, f"streaming_{produce}")
    schema = ledger(spark, data_dir).schema
    q = st.start_component_stream(spark, table_path(data_dir, LEDGER), schema, f"{run}/out", f"{run}/checkpoint", produce=produce)
    q.awaitTermination()
    out = Versions(spark, f"{run}/out")
    latest = out.latest()
    if latest is None:
        raise RuntimeError("the stream produced no batch")
    return out.read(latest)


def streaming_risk_components(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-loan components maintained by a stream over the ledger rows."""
    return _run_stream(spark, data_dir, "components", work_dir)


def streaming_risk_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All loans rescored after every micro-batch of arriving ledger rows."""
    return _run_stream(spark, data_dir, "scores", work_dir)


def incremental_risk_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Scores kept current as workbooks arrive in upload order."""
    run = work_dir or new_run_dir(spark, "incremental_scores")
    return st.incremental_scores(spark, read_table(spark, data_dir, UPLOADS), ledger(spark, data_dir), run)


def daily_collections_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cash collected per office and day, kept current while ledger lines arrive."""
    run = work_dir or new_run_dir(spark, "daily_collections")
    arrivals = read_table(spark, data_dir, ARRIVALS)
    collections.start_collections_stream(spark, table_path(data_dir, LEDGER), ledger(spark, data_dir).schema, arrivals, run).awaitTermination()
    return collections.office_collections(spark, run, read_table(spark, data_dir, UPLOADS))


def overdue_alerts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One alert per instalment that passed its grace period unpaid, as of the latest arrival."""
    run = work_dir or new_run_dir(spark, "overdue_alerts")
    arrivals = read_table(spark, data_dir, ARRIVALS)
    alerts.start_alert_stream(spark, table_path(data_dir, LEDGER), ledger(spark, data_dir).schema, arrivals, run).awaitTermination()
    return alerts.alerts_until(spark, run, arrivals.agg(F.max("recibido_en")).first()[0])
