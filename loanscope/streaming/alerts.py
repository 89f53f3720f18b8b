"""Alerts for instalments that pass their grace period unpaid, while ledger lines stream in.

An instalment's alert moment is the end of its grace period, or the arrival of its
first line if that is later. No further line is needed for it to pass, so instalments
whose moment is still to come wait in a table of their own, which every batch looks
through. Time is the arrival time of the lines: a batch that moves it from one moment to
another raises exactly the alerts in between, so none is lost or repeated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanscope.operators.scoring import DEFAULT_CATEGORY, DEFAULT_GRACE_DAYS, filter_category, typed_lines
from loanscope.streaming.versions import Versions, as_stream_path

_INSTALMENT = ["credito", "numeroCuota", "due"]
_ALERTS = "credito string, numeroCuota int, due timestamp_ntz, alerted_at timestamp_ntz"


def _moment(value: datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def start_alert_stream(
    spark: SparkSession,
    source_path: str,
    schema,
    arrivals: DataFrame,
    work_dir: str,
    grace_days: int = DEFAULT_GRACE_DAYS,
    category: str = DEFAULT_CATEGORY,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each batch's new alerts under ``work_dir/alerts`` and stop when all lines at hand are read.

    An instalment is a loan, an instalment number and a due date; a line pays it if it
    has a valid payment date or a positive amount. Lines missing from ``arrivals``
    (row_seq, recibido_en) have not arrived and are passed over; repeated lines change
    nothing. Files must come in the order in which their lines arrived. Payments after
    the alert moment withdraw no alert. Run again with the same ``work_dir`` to go on.
    """
    base = work_dir.rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = typed_lines(filter_category(reader.parquet(as_stream_path(source_path)), category), keep=["numeroCuota"])
    lines = lines.where("credito IS NOT NULL AND numeroCuota IS NOT NULL AND due IS NOT NULL")
    arrived = lines.join(arrivals.select(F.col("row_seq").alias("seq"), F.col("recibido_en").alias("received")), "seq")
    pays = F.col("paid").isNotNull() | (F.col("amount_paid") > 0)
    instalments = arrived.groupBy(*_INSTALMENT).agg(
        F.min("received").alias("first"), F.min(F.when(pays, F.col("received"))).alias("payment"), F.max("received").alias("last")
    )
    waiting, clock = Versions(spark, f"{base}/waiting"), Versions(spark, f"{base}/clock")

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        latest, before = changed.agg(F.max("last")).first()[0], clock.latest(before=batch_id)
        start = None if before is None else clock.read(before).first()["now"]
        now = max((x for x in (latest, start) if x is not None), default=None)
        if now is not None:
            seen = changed.select(*_INSTALMENT, "first", "payment")
            if start is not None:
                seen = seen.unionByName(waiting.read(waiting.latest(before=batch_id)).drop("alerted_at"))
            known = seen.groupBy(*_INSTALMENT).agg(F.min("first").alias("first"), F.min("payment").alias("payment"))
            known = known.withColumn("alerted_at", F.greatest(F.col("due") + F.make_dt_interval(days=F.lit(int(grace_days))), "first"))
            unpaid = known.where("payment IS NULL OR payment > alerted_at")
            if start is not None:  # earlier moments were dealt with by the batches before
                unpaid = unpaid.where(F.col("alerted_at") >= _moment(start))
            passed = F.col("alerted_at") < _moment(now)
            unpaid.where(passed).select(*_INSTALMENT, "alerted_at").write.mode("overwrite").parquet(f"{base}/alerts/batch={batch_id}")
            clock.write(spark.range(1).select(_moment(now).alias("now")), batch_id)
            waiting.write(unpaid.where(~passed), batch_id)
        changed.unpersist()

    writer = instalments.writeStream.outputMode("update").foreachBatch(raise_alerts)
    return writer.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()


def alerts_until(spark: SparkSession, work_dir: str, until: datetime | None) -> DataFrame:
    """All alerts up to ``until``, that moment included: ``(credito, numeroCuota, due, alerted_at)``.

    Those whose moment came after the last line read are taken from the waiting instalments.
    """
    base = work_dir.rstrip("/")
    waiting = Versions(spark, f"{base}/waiting")
    latest = waiting.latest()
    if latest is None or until is None:
        return spark.createDataFrame([], _ALERTS)
    raised = spark.read.schema(f"{_ALERTS}, batch int").parquet(f"{base}/alerts").where(F.col("batch") <= latest).drop("batch")
    return raised.unionByName(waiting.read(latest).select(raised.columns)).where(F.col("alerted_at") <= _moment(until))
