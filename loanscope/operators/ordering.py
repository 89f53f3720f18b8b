"""Positions of rows within sorted groups, without sorting a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sends every row of
a group to one task. :func:`positions_within` instead range-partitions on
``(g, v)``, so a large group spreads over many partitions; each partition
numbers its rows locally, and per-partition counts per group become offsets.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from loanscope.sources.tables import materialize

# Shipped by value so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def positions_within(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "position", partitions: int | None = None, few_groups: bool = False) -> DataFrame:
    """Add ``out``: 1-based position of each row within its ``by`` group in ``order``.

    Rows equal in ``by`` and ``order`` get distinct, consecutive positions.
    ``few_groups`` says that the number of groups has a small bound, and broadcasts
    their offsets, so that numbered rows aren't shuffled again.
    """
    by, order = list(by), list(order)
    P = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = df.columns
    ranged = df.repartitionByRange(P, *by, *order).withColumn("_pid", F.spark_partition_id().cast("bigint"))
    ranged = ranged.sortWithinPartitions(*by, *order)
    schema = StructType(
        [StructField(f.name, f.dataType, True) for f in ranged.schema.fields if f.name != "_pid"]
        + [StructField("_pid", LongType()), StructField("_local", LongType()), StructField("_summary", BooleanType())]
    )

    def number(batches):
        # Rows arrive sorted by group: number each contiguous run.
        totals: dict = {}
        carry_key, carry = None, 0
        pid = None
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            pid = int(pdf["_pid"].iloc[0])
            keycols = [pdf[c].to_numpy(dtype=object) for c in by]
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for arr in keycols:
                change[1:] |= arr[1:] != arr[:-1]
            starts = np.flatnonzero(change)
            gid = np.cumsum(change) - 1
            local = np.arange(1, n + 1, dtype=np.int64) - starts[gid]
            first_key = tuple(arr[0] for arr in keycols)
            if carry_key is not None and first_key == carry_key:
                local[gid == 0] += carry
            ends = np.append(starts[1:] - 1, n - 1)
            for s0, e in zip(starts, ends):
                totals[tuple(arr[s0] for arr in keycols)] = int(local[e])
            carry_key, carry = tuple(arr[n - 1] for arr in keycols), int(local[n - 1])
            res = pdf[cols].copy()
            res["_pid"] = pid
            res["_local"] = local
            res["_summary"] = False
            yield res
        if pid is not None and totals:
            summ = pd.DataFrame({c: [None] * len(totals) for c in cols})
            for i, c in enumerate(by):
                summ[c] = [g[i] for g in totals]
            summ["_pid"] = pid
            summ["_local"] = list(totals.values())
            summ["_summary"] = True
            yield summ

    # Written once: range boundaries are sampled, so a second evaluation could divide the rows differently.
    numbered = materialize(ranged.mapInPandas(number, schema))
    totals = numbered.where("_summary").select(*by, "_pid", F.col("_local").alias("_total"))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_pid", F.coalesce(F.sum("_total").over(w), F.lit(0)).alias("_offset"))
    rows = numbered.where(~F.col("_summary")).alias("r")
    offs = offsets.alias("o")
    cond = [F.col("r._pid") == F.col("o._pid")] + [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in by]
    joined = rows.join(F.broadcast(offs) if few_groups else offs, cond, "inner")
    return joined.select(*[F.col(f"r.{c}") for c in cols], (F.col("o._offset") + F.col("r._local")).cast("long").alias(out))
