import os
import random
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanscope.operators import scoring
from loanscope.plans import streaming as jobs
from loanscope.streaming import alerts, collections

from helpers import rows_of


def split_files(spark, ledger, folder, parts, seed=1):
    """Write the ledger as ``parts`` files in a shuffled order of rows."""
    shuffled = ledger.withColumn("_part", (F.xxhash64("row_seq", F.lit(seed)) % parts + parts) % parts)
    paths = []
    for p in random.Random(seed).sample(range(parts), parts):
        path = f"{folder}/part{p}"
        shuffled.where(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def test_daily_collections_count_each_line_once_across_stops(spark, sf0001, tmp_dir):
    ledger = spark.read.parquet(f"{sf0001}/cuotas.parquet")
    arrivals = spark.read.parquet(f"{sf0001}/recepciones.parquet")
    uploads = spark.read.parquet(f"{sf0001}/cargas.parquet").limit(2)
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    # Every part arrives, and the first one again at the end.
    parts = split_files(spark, ledger, f"{tmp_dir}/staged", 3)
    for i, part in enumerate([*parts, parts[0]]):
        spark.read.schema(ledger.schema).parquet(part).coalesce(1).write.mode("append").parquet(src)
        if i != 1:
            collections.start_collections_stream(spark, src, ledger.schema, arrivals, work, max_files_per_trigger=1).awaitTermination()
    got = collections.office_collections(spark, work, uploads)

    lines = scoring.typed_lines(scoring.filter_category(ledger), keep=["source_file"]).dropDuplicates(["seq"]).where("paid IS NOT NULL")
    lines = lines.join(uploads, "source_file", "left").join(arrivals.withColumnRenamed("row_seq", "seq"), "seq", "left")
    expected = lines.groupBy("oficina", F.to_date("paid").alias("payment_day")).agg(
        F.count("*"), F.sum(F.coalesce("amount_paid", F.lit(0.0))), F.max("recibido_en")
    )
    assert rows_of(got, 3) == rows_of(expected, 3) != []


@pytest.mark.parametrize("job", ["streaming_risk_scores", "incremental_risk_scores", "daily_collections_stream", "overdue_alerts_stream"])
def test_a_job_called_again_with_its_work_folder_repeats_nothing(spark, sf0001, tmp_dir, job):
    first = rows_of(getattr(jobs, job)(spark, sf0001, f"{tmp_dir}/work"), 3)
    assert rows_of(getattr(jobs, job)(spark, sf0001, f"{tmp_dir}/work"), 3) == first != []


def expected_alerts(ledger, arrivals):
    """Plain Python: the instalments without a payment by their alert moment."""
    received = {r["row_seq"]: r["recibido_en"] for r in arrivals.collect()}
    lines = scoring.typed_lines(scoring.filter_category(ledger), keep=["numeroCuota"]).collect()
    instalments = {}
    for r in lines:
        key = (r["credito"], r["numeroCuota"], r["due"])
        if r["seq"] in received and None not in key:
            pays = r["paid"] is not None or (r["amount_paid"] or 0) > 0
            instalments.setdefault(key, []).append((received[r["seq"]], pays))
    found = []
    for key, events in instalments.items():
        moment = max(key[2] + timedelta(days=5), min(at for at, _ in events))
        if moment <= max(received.values()) and not any(pays and at <= moment for at, pays in events):
            found.append((*key, moment))
    return sorted(found, key=repr)


@pytest.mark.parametrize("files", [1, 3])
def test_alerts_are_raised_once_in_any_batches_and_across_stops(spark, odd_dir, tmp_dir, files):
    ledger, arrivals = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("cuotas", "recepciones"))
    src, work = f"{tmp_dir}/src", f"{tmp_dir}/work"
    ordered = ledger.join(arrivals, "row_seq", "left").withColumn("part", F.ntile(files).over(Window.orderBy("recibido_en"))).cache()
    for part in range(1, files + 1):
        ordered.where(F.col("part") == part).select(ledger.columns).coalesce(1).write.mode("append").parquet(src)
        if part != 1 or files == 1:
            alerts.start_alert_stream(spark, src, ledger.schema, arrivals, work, max_files_per_trigger=1).awaitTermination()
    latest = arrivals.agg(F.max("recibido_en")).first()[0]
    assert rows_of(alerts.alerts_until(spark, work, latest)) == expected_alerts(ledger, arrivals) != []


def test_an_alert_needs_no_further_line_and_payments_count_up_to_its_moment(spark, tmp_dir):
    columns = ["row_seq", "credito", "numeroCuota", "fechaEsperadaPago", "fechaPagoRecibido", "totalTrans"]
    rows = [
        (1, "unpaid", 1, "2024-03-01", None, None),
        (2, "paid at the last moment", 1, "2024-03-01", None, None),
        (3, "paid at the last moment", 1, "2024-03-01", "2024-03-06", "10"),
        (4, "paid a second late", 1, "2024-03-01", None, "0"),
        (5, "paid a second late", 1, "2024-03-01", None, "10"),
        (6, "not due at the end", 1, "2024-03-02", None, None),
        (7, "never arrived", 1, "2024-01-01", None, None),
    ]
    moments = {1: "2024-02-01", 2: "2024-02-01", 3: "2024-03-06", 4: "2024-02-01", 5: "2024-03-06 00:00:01", 6: "2024-02-01"}
    lines = spark.createDataFrame(rows, "row_seq long, credito string, numeroCuota int, fechaEsperadaPago string, fechaPagoRecibido string, totalTrans string")
    others = ["cuotaEsperada", "saldoCapitalActual", "totalDesembolso", "cobranzaTrans"]
    ledger = lines.select(*columns, *[F.lit(None).cast("string").alias(c) for c in others], F.lit("MOTOS").alias("categoriaProductoCrediticio"))
    arrivals = spark.createDataFrame(list(moments.items()), "row_seq long, at string").select("row_seq", F.col("at").cast("timestamp_ntz").alias("recibido_en"))
    ledger.coalesce(1).write.parquet(f"{tmp_dir}/src")
    alerts.start_alert_stream(spark, f"{tmp_dir}/src", ledger.schema, arrivals, f"{tmp_dir}/work").awaitTermination()
    got = alerts.alerts_until(spark, f"{tmp_dir}/work", datetime(2024, 3, 6, 0, 0, 1)).orderBy("credito").collect()
    assert [(r["credito"], str(r["alerted_at"])) for r in got] == [("paid a second late", "2024-03-06 00:00:00"), ("unpaid", "2024-03-06 00:00:00")]
