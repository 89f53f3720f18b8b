"""How a dealer's loans were being repaid, as far as known when an application came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.parsing import wall_clock_micros
from loanscope.operators.neighbors import count_at_most
from loanscope.operators.scoring import DEFAULT_CATEGORY, DEFAULT_GRACE_DAYS, filter_category, is_late, typed_lines
from loanscope.sources.tables import materialize


def dealer_track_record(register: DataFrame, ledger: DataFrame, arrivals: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Every register row with ``n_known`` and ``late_ratio`` of its dealer's instalments known before it.

    A dealer's loans are those that the register lists with exactly its name. An
    instalment is known from its arrival on; the arrivals of all dealers are counted
    up to each application in one sorted pass, so nothing that came later has an
    effect and a large dealer is spread over many tasks.
    """
    applications = materialize(register.select("numeroCredito", "source_file", "concesionario", "fechaSolicitud").withColumn("qid", F.monotonically_increasing_id()))
    loans = applications.select(F.col("concesionario").alias("dealer"), F.col("numeroCredito").alias("credito")).dropna().distinct()
    lines = typed_lines(filter_category(ledger, category)).where("due IS NOT NULL").select("seq", "credito", is_late(grace_days).alias("late")).dropDuplicates(["seq"])
    known = lines.join(arrivals.select(F.col("row_seq").alias("seq"), wall_clock_micros(F.col("recibido_en")).alias("v")), "seq")
    # Late instalments are counted once more on their own.
    kinds = F.when(F.col("late"), F.array(F.lit("all"), F.lit("late"))).otherwise(F.array(F.lit("all")))
    points = known.join(loans, "credito").select("dealer", F.explode(kinds).alias("counts"), "v")
    asked = applications.where("concesionario IS NOT NULL AND fechaSolicitud IS NOT NULL")
    before = wall_clock_micros(F.col("fechaSolicitud")) - 1
    queries = asked.select(F.col("concesionario").alias("dealer"), F.explode(F.array(F.lit("all"), F.lit("late"))).alias("counts"), "qid", before.alias("a"))
    counted = count_at_most(points, queries, ["dealer", "counts"]).groupBy("qid").agg(
        F.max(F.when(F.col("counts") == "all", F.col("n_le"))).alias("n_known"), F.max(F.when(F.col("counts") == "late", F.col("n_le"))).alias("n_late")
    )
    out = applications.join(counted, "qid", "left").fillna(0, ["n_known"])
    return out.select("numeroCredito", "source_file", "concesionario", "fechaSolicitud", "n_known", F.try_divide("n_late", "n_known").alias("late_ratio"))
