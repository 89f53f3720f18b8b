"""Data-quality jobs over the loan register and the raw ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import distribution as dist
from loanscope.operators import quality
from loanscope.operators import register as reg
from loanscope.plans.common import AS_OF, ledger, register_table, register_with_age

REGISTER_NUMERIC = (
    "personasACargo",
    "ingresosMensuales",
    "puntajeBuro",
    "montoFinanciado",
    "plazoMeses",
    "tasaMensual",
    "cuotaInicial",
    "cilindraje",
    "age",
)
# Sheet position and source are bookkeeping, not ledger content.
LEDGER_POSITION_COLUMNS = ("row_seq", "source_file")


def register_ages(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Whole age in years of every register row, missing ages median-filled."""
    loans = reg.derive_age(register_table(spark, data_dir), as_of=as_of)
    return loans.select("numeroCredito", "source_file", "fechaNacimiento", "age")


def register_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column types of the register as delivered."""
    return quality.table_overview(register_table(spark, data_dir))


def register_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register columns with nulls, highest count first."""
    return quality.missing_values(register_table(spark, data_dir))


def register_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in the register beyond the first copy."""
    return quality.duplicate_count(register_table(spark, data_dir))


def register_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows whose id repeats an earlier row's id (null counting as one id)."""
    return quality.duplicate_count(register_table(spark, data_dir), ["numeroCredito"])


def register_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, missing and missing share per register column, derived age last."""
    return quality.column_profile(register_with_age(spark, data_dir))


def register_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each text column of the register."""
    return quality.top_values(register_table(spark, data_dir))


def describe_register_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric register columns and derived age."""
    loans = register_with_age(spark, data_dir)
    return dist.describe_numeric(loans, [c for c in REGISTER_NUMERIC if c in loans.columns])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every register column."""
    return quality.approx_distinct_profile(register_table(spark, data_dir))


def register_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan ids listed with conflicting contents."""
    return quality.key_conflicts(register_table(spark, data_dir), "numeroCredito")


def ledger_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger columns with null cells, highest count first."""
    return quality.missing_values(ledger(spark, data_dir))


def ledger_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded more than once: whole-row, and by content ignoring sheet position."""
    cuotas = ledger(spark, data_dir)
    content = [c for c in cuotas.columns if c not in LEDGER_POSITION_COLUMNS]
    whole = quality.duplicate_count(cuotas, name="n_duplicates")
    by_content = quality.duplicate_count(cuotas, content, name="n_duplicates_content")
    return whole.crossJoin(by_content)


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, null and null share per raw ledger column."""
    return quality.column_profile(ledger(spark, data_dir))


def ledger_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent raw values of each ledger text column."""
    return quality.top_values(ledger(spark, data_dir))
