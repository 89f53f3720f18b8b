"""Writers for result tables.

Results are written as distributed tables (Parquet by default), unrounded.
Outlier details are written one output per side, and a side without rows
gets no output at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.operators.scoring import SCORE_COLUMNS


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    df.write.format(fmt).mode(mode).save(path)
    return path


def write_scores(scores: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write the six score columns to ``path``."""
    return write_table(scores.select(*SCORE_COLUMNS), path, fmt, mode)


def write_outlier_details(details: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> list[str]:
    """Write each side of the outlier details as its own output under ``path``.

    Partitioning by ``side`` writes one folder per side present
    (``side=high``, ``side=low``) in a single distributed job; a side without
    rows produces no folder. Returns the folders written.
    """
    details.write.format(fmt).mode(mode).partitionBy("side").save(path)
    return [path]


def read_outlier_details(spark, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read written outlier details back, ``side`` restored from the folder names.

    Pass the written ``schema`` so that an export without any side reads back
    as an empty table.
    """
    reader = spark.read.format(fmt)
    df = (reader.schema(schema) if schema is not None else reader).load(path)
    cols = [c for c in df.columns if c != "side"]
    return df.select(F.col("side").cast("string").alias("side"), *cols)
