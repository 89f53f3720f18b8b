"""Data-quality profiling of any table.

All profiles read the table as stored: text compares exactly (case, accents
and surrounding spaces matter, no Unicode normalisation), empty text is not
missing, and repeated rows count each time. Wide per-column statistics are
computed in one aggregation pass and unpivoted to one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, ByteType, DoubleType, FloatType, IntegerType, LongType, MapType, ShortType, StringType, StructType, TimestampType

HLL_LG_CONFIG_K = 14


def type_name(df: DataFrame, col: str) -> str:
    """Spark SQL type name of a column (``string``, ``int``, ``double`` ...)."""
    return df.schema[col].dataType.simpleString()


def table_overview(df: DataFrame) -> DataFrame:
    """``(position, column, type, n_rows, n_columns)``, one row per column in table order."""
    n_cols = len(df.columns)
    entries = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"), F.lit(type_name(df, c)).alias("type"))
            for i, c in enumerate(df.columns)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(entries), "n_rows", F.lit(n_cols).alias("n_columns"))


def _null_counts(df: DataFrame) -> DataFrame:
    """Long ``(column, n_missing, pct_missing)`` from one aggregation pass."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(df.columns)]
    )
    long = wide.select("_rows", F.inline(entries))
    return long.select(
        "column",
        "n_missing",
        F.try_divide(100.0 * F.col("n_missing"), F.col("_rows").cast("double")).alias("pct_missing"),
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one null: ``(rank, column, n_missing, pct_missing)``.

    Ranked by count descending, ties by name. The ranking window sees one row
    per column, never row-level data.
    """
    long = _null_counts(df).where(F.col("n_missing") > 0)
    w = Window.orderBy(F.col("n_missing").desc(), F.col("column").asc())
    return long.select(F.row_number().over(w).cast("int").alias("rank"), "column", "n_missing", "pct_missing")


def _as_text(df: DataFrame, col: str) -> Column:
    """A column as text that is equal exactly where its values are; null stays null."""
    kind = df.schema[col].dataType
    if isinstance(kind, (FloatType, DoubleType)):
        return (F.col(col) + F.lit(0).cast(kind)).cast("string")  # -0.0 equals 0.0
    if isinstance(kind, TimestampType):
        return F.unix_micros(col).cast("string")  # local times repeat when clocks go back
    if _nested(df, col):
        return F.to_json(F.array(col), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.hex(col) if isinstance(kind, BinaryType) else F.col(col).cast("string")


def _nested(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (ArrayType, MapType, StructType))


def row_keys(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Grouping keys that are equal exactly where rows are equal in ``cols``; nulls compare equal.

    Several plain columns become one SHA-256 digest, so a grouping of whole rows
    moves 32 bytes of each row however wide it is.
    """
    plain = [c for c in cols if not _nested(df, c)]
    if len(plain) < 3:
        return [F.col(c) for c in cols]
    # Each value follows its length, so no two rows give the same text.
    parts = [F.coalesce(F.concat(F.octet_length(_as_text(df, c)).cast("string"), F.lit(":"), _as_text(df, c)), F.lit("-")) for c in plain]
    return [F.unhex(F.sha2(F.concat(*parts), 256)).alias("_digest"), *[F.col(c) for c in cols if c not in plain]]


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None, name: str = "n_duplicates") -> DataFrame:
    """One row: rows minus distinct rows over ``cols`` (default all); nulls compare equal."""
    cols = list(cols) if cols is not None else df.columns
    groups = df.groupBy(*row_keys(df, cols)).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias(name))


def column_profile(df: DataFrame) -> DataFrame:
    """``(column, type, n_distinct, n_missing, pct_missing)`` per column.

    Exact distinct counts of non-null values for every column, in one pass:
    values are counted in long form, so a task keeps single values and no rows
    as wide as the table.
    """
    cols = df.columns
    names = F.array(*[F.struct(F.lit(i).alias("_at"), F.lit(c).alias("column"), F.lit(type_name(df, c)).alias("type")) for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(i).alias("_at"), F.when(F.col(c).isNotNull(), _as_text(df, c)).alias("_value")) for i, c in enumerate(cols)])
    values = df.select(F.inline(entries)).groupBy("_at", "_value").agg(F.count(F.lit(1)).alias("_n"))
    counts = values.groupBy("_at").agg(
        F.count("_value").alias("_distinct"),
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_n")).otherwise(0)).alias("_missing"),
    )
    # An empty table has its columns too.
    long = df.sparkSession.range(1).select(F.inline(names)).join(counts, "_at", "left")
    missing = F.coalesce("_missing", F.lit(0)).cast("bigint")
    return long.select(
        "column",
        "type",
        F.coalesce("_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        missing.alias("n_missing"),
        F.try_divide(100.0 * missing, F.col("_rows").cast("double")).alias("pct_missing"),
    )


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def top_values(df: DataFrame, cols: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """``(column, rank, value, n)``: the ``k`` most frequent non-null values per text column.

    Ties break by value in code-point order. The ``rank <= k`` filter lets
    Spark keep only the top rows per column before the final shuffle.
    """
    cols = list(cols) if cols is not None else string_columns(df)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.inline(entries)).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column", F.col("rank").cast("int").alias("rank"), "value", "n")


def _hll_input(df: DataFrame, col: str):
    dt = df.schema[col].dataType
    if isinstance(dt, (IntegerType, LongType, StringType, BinaryType)):
        return F.col(col)
    if isinstance(dt, (ShortType, ByteType)):
        return F.col(col).cast("int")
    return F.col(col).cast("string")


def approx_distinct_profile(df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """``(column, n_distinct_approx)`` from mergeable HLL sketches.

    Relative standard error about 1.04 / sqrt(2^lg_config_k) (0.8% at 14);
    small cardinalities are counted exactly by the sketch's list mode. The
    sketch skips empty text, which is counted apart.
    """
    cols = df.columns

    def distinct(c: str):
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_hll_input(df, c), lg_config_k))
        if isinstance(df.schema[c].dataType, (StringType, BinaryType)):
            estimate = estimate + F.coalesce(F.max((F.length(c) == 0).cast("int")), F.lit(0))
        return estimate

    wide = df.agg(*[distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("bigint").alias("n_distinct_approx")) for i, c in enumerate(cols)])
    return wide.select(F.inline(entries))


def key_conflicts(df: DataFrame, key: str, file_col: str = "source_file") -> DataFrame:
    """Non-null keys carried by at least two distinct whole rows.

    ``(key, n_rows, n_versions, n_files)``: all rows, distinct whole rows and
    distinct source files with that key.
    """
    keyed = df.where(F.col(key).isNotNull())
    others = [c for c in df.columns if c not in (key, file_col)]
    versions = keyed.groupBy(key, file_col, *row_keys(df, others)).agg(F.count(F.lit(1)).alias("_c"))
    per_key = versions.groupBy(key).agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.count_distinct(file_col).cast("bigint").alias("n_files"),
    )
    return per_key.where(F.col("n_versions") >= 2)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row ``n_duplicates``: whole-row repeats beyond the first copy."""
    return duplicate_count(df)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``n_duplicates``: rows whose key repeats an earlier row's key (null is one key)."""
    return duplicate_count(df, keys)
