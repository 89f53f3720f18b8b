"""One clean register row per loan, with doubtful rows set aside."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanscope.functions.parsing import to_timestamp_ntz
from loanscope.operators.register import BIRTH_DATE, REGISTER_KEY
from loanscope.sources.tables import materialize

NO_ID = "no loan id"
CONFLICT = "conflicting rows in the latest upload"


def clean_id(col: str = REGISTER_KEY) -> Column:
    """The loan id without spaces at its ends and leading zeros; null when nothing is left."""
    return F.nullif(F.regexp_replace(F.trim(F.col(col)), r"^0+", ""), F.lit(""))


def clean_levels(text: Column) -> Column:
    """Upper-case text without accents and extra spaces; null when nothing is left."""

    @F.pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFD", v), na_action="ignore")

    plain = F.upper(F.regexp_replace(decompose(text), r"\p{M}+", ""))
    return F.nullif(F.trim(F.regexp_replace(plain, " +", " ")), F.lit(""))


def clean_register(register: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: clean rows by loan, and the given rows set aside with the ``reason``.

    Of each id only the rows of its latest upload compete; workbooks that
    ``uploads`` lacks count as oldest. Competing rows that agree after cleaning
    give one row, with the smallest ``source_file`` and ``n_rows``, the register
    rows of that id. If they differ, every row of the id is set aside, as are rows
    without an id. Equal rows are combined before anything is gathered by id.
    """
    fields = [f for f in register.schema.fields if f.name not in (REGISTER_KEY, "source_file")]

    def cleaned(name, dtype):
        if name == BIRTH_DATE:
            return to_timestamp_ntz(name, dtype).cast("date")
        return clean_levels(F.col(name)) if isinstance(dtype, StringType) else F.col(name)

    rows = register.select(clean_id().alias(REGISTER_KEY), "source_file", *[cleaned(f.name, f.dataType).alias(f.name) for f in fields])
    loaded = uploads.select("source_file", F.col("cargado_en").alias("_loaded"))
    rows = rows.where(F.col(REGISTER_KEY).isNotNull()).join(loaded, "source_file", "left")
    content = [f.name for f in fields]
    versions = rows.groupBy(REGISTER_KEY, "_loaded", *content).agg(F.min("source_file").alias("source_file"), F.count(F.lit(1)).alias("_n"))
    uploaded = versions.groupBy(REGISTER_KEY, "_loaded").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions"), F.first(F.struct("source_file", *content)).alias("_row")
    )
    # A struct around the time keeps null, the oldest, among the compared values.
    latest = F.max_by(F.struct("_versions", "_row"), F.struct("_loaded"))
    loans = materialize(uploaded.groupBy(REGISTER_KEY).agg(F.sum("_n").alias("n_rows"), latest.alias("_latest")))

    order = [F.col(REGISTER_KEY) if c == REGISTER_KEY else F.col(f"_latest._row.{c}").alias(c) for c in register.columns]
    clean = loans.where("_latest._versions = 1").select(*order, "n_rows")
    conflicts = loans.where("_latest._versions > 1").select(F.col(REGISTER_KEY).alias("_id"))
    no_id = register.where(clean_id().isNull()).withColumn("reason", F.lit(NO_ID))
    conflicting = register.join(conflicts, clean_id() == F.col("_id"), "left_semi").withColumn("reason", F.lit(CONFLICT))
    return clean, no_id.unionByName(conflicting)
