"""What the text operators share: reading documents, storing steps, splits by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.sources.tables import new_run_dir, read_table

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation and
    every read sees the same rows. With ``free_shuffles`` Spark gives up what it
    shuffled for this step as soon as it is written, not when memory runs short.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str | Column, parts: int) -> Column:
    """crc32 of the id as text modulo ``parts``; a null id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % parts


def chunked(df: DataFrame, chunk_bytes: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``chunk``: rows dealt by a hash of ``key`` into groups of about ``chunk_bytes`` of text.

    The number of groups follows the input, so one group stays small at any size.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(1, -(-int(total) // chunk_bytes))
    return df.withColumn("chunk", F.pmod(F.xxhash64(F.col(key), F.octet_length(text)), F.lit(parts)).cast("int"))


def numbered(df: DataFrame, key: str, order: list[str], part: str = "part") -> DataFrame:
    """Add ``position``: gapless numbers from 0 within each value of ``key``.

    ``df`` must be a stored table whose ``part`` column names the task that wrote
    each row. Rows are numbered within (key, part) and shifted by the counts of
    the parts before, so no task gathers all rows of a frequent key.
    """
    from pyspark.sql import Window

    counts = df.groupBy(key, part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shift = counts.select(F.col(key).alias("_key"), F.col(part).alias("_part"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = Window.partitionBy(key, part).orderBy(*order)
    return (
        df.withColumn("_row", F.row_number().over(local) - 1)
        .join(shift, (F.col(key) == F.col("_key")) & (F.col(part) == F.col("_part")))
        .withColumn("position", (F.col("_before") + F.col("_row")).cast(T.LongType()))
        .drop("_row", "_key", "_part", "_before")
    )
