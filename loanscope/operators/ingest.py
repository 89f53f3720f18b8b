"""Upload checks: did each workbook deliver usable rows on each sheet?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.parsing import to_timestamp_ntz
from loanscope.operators.scoring import CATEGORY_COLUMN, DEFAULT_CATEGORY

LEDGER_SHEET = "HistoricoPagoCuotas"
REGISTER_SHEET = "ListadoCreditos"
INGEST_CHECKS = ("ledger_rows", "motos_rows", "loans_scored", "register_rows", "birth_dates_valid")


def ingest_report(uploads: DataFrame, ledger: DataFrame, loans: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """``(source_file, check, status, n)`` for every workbook of the upload log.

    Ledger checks: lines, lines of the scored category, and distinct loans
    among them (a null id counting as one). Register checks: rows and valid
    birth dates; a workbook without a register sheet gets 0 for them while
    its ledger checks stand. Rows of workbooks missing from the log are
    ignored. ``status`` is 'ok' when ``n`` > 0, else 'fail'.
    """
    in_cat = F.col(CATEGORY_COLUMN) == F.lit(category)
    led = ledger.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_if(in_cat).alias("motos_rows"),
        (F.count_distinct(F.when(in_cat, F.col("credito"))) + F.max(F.when(in_cat & F.col("credito").isNull(), 1).otherwise(0))).alias("loans_scored"),
    )
    birth = to_timestamp_ntz(F.col("fechaNacimiento"), loans.schema["fechaNacimiento"].dataType)
    reg = loans.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("register_rows"),
        F.count(birth).alias("birth_dates_valid"),
    )
    base = uploads.select("source_file", F.array_contains("hojas", REGISTER_SHEET).alias("_has_register"))
    joined = base.join(led, "source_file", "left").join(reg, "source_file", "left")
    value = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    reg_value = lambda c: F.when(F.col("_has_register"), value(c)).otherwise(F.lit(0).cast("bigint"))
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("check"), (reg_value(c) if c in ("register_rows", "birth_dates_valid") else value(c)).alias("n"))
            for c in INGEST_CHECKS
        ]
    )
    long = joined.select("source_file", F.inline(entries))
    return long.select("source_file", "check", F.when(F.col("n") > 0, "ok").otherwise("fail").alias("status"), "n")
