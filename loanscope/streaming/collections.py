"""Daily collected cash per office, kept current while ledger lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanscope.operators.scoring import DEFAULT_CATEGORY, filter_category, typed_lines
from loanscope.streaming.versions import Versions, as_stream_path


def start_collections_stream(
    spark: SparkSession,
    source_path: str,
    schema,
    arrivals: DataFrame,
    work_dir: str,
    category: str = DEFAULT_CATEGORY,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep payments per workbook and day under ``work_dir/totals``.

    The stream's state remembers every line (``row_seq``), so a line loaded
    again counts once however late it comes, and no line is dropped as late. Each
    micro-batch adds its new lines to the totals before it; a batch repeated after
    a failure starts from those same totals. Run again with the same ``work_dir``
    to go on where the stream stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = typed_lines(filter_category(reader.parquet(as_stream_path(source_path)), category), keep=["source_file"])
    payments = lines.where(F.col("paid").isNotNull()).select(
        F.col("seq").alias("row_seq"), "source_file", F.col("paid").cast("date").alias("payment_day"), F.coalesce("amount_paid", F.lit(0.0)).alias("amount")
    )
    totals = Versions(spark, f"{work_dir.rstrip('/')}/totals")

    def add(batch: DataFrame, batch_id: int) -> None:
        received = batch.join(arrivals.select("row_seq", "recibido_en"), "row_seq", "left")
        new = received.groupBy("source_file", "payment_day").agg(
            F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("collected"), F.max("recibido_en").alias("last_received")
        )
        before = totals.latest(before=batch_id)
        totals.write(new if before is None else sum_payments(totals.read(before).unionByName(new), "source_file"), batch_id)

    writer = payments.dropDuplicates(["row_seq"]).writeStream.outputMode("append").foreachBatch(add)
    return writer.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start()


def sum_payments(totals: DataFrame, by: str) -> DataFrame:
    """Totals combined to one row per ``by`` and day."""
    return totals.groupBy(by, "payment_day").agg(
        F.sum("n_payments").alias("n_payments"), F.sum("collected").alias("collected"), F.max("last_received").alias("last_received")
    )


def office_collections(spark: SparkSession, work_dir: str, uploads: DataFrame) -> DataFrame:
    """The latest totals by office; workbooks missing from ``uploads`` have a null office."""
    totals = Versions(spark, f"{work_dir.rstrip('/')}/totals")
    latest = totals.latest()
    if latest is None:
        raise RuntimeError("the stream has written no totals")
    return sum_payments(totals.read(latest).join(uploads.select("source_file", "oficina"), "source_file", "left"), "oficina")
