"""Ledger validation and typing.

The scoring needs thirteen ledger columns. Dates and amounts arrive as text
and are typed by the rules in :mod:`loanscope.functions.parsing`; invalid
cells become null. Identifiers, category, notes and other columns pass
through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from loanscope.functions.parsing import CELL_BAD, CELL_NULL, CELL_VALID, amount_cell_status, date_cell_status, loan_key, to_double, to_timestamp_ntz

# The thirteen ledger columns the scoring requires, in reporting order.
REQUIRED_LEDGER_COLUMNS = (
    "fechaDesembolso",
    "fechaEsperadaPago",
    "fechaPagoRecibido",
    "fechaRegistro",
    "fechaTRansaccion",
    "credito",
    "reglaCobranza",
    "cuotaEsperada",
    "totalTrans",
    "saldoCapitalActual",
    "totalDesembolso",
    "cobranzaTrans",
    "categoriaProductoCrediticio",
)
LEDGER_DATE_COLUMNS = (
    "fechaDesembolso",
    "fechaEsperadaPago",
    "fechaPagoRecibido",
    "fechaRegistro",
    "fechaTRansaccion",
)
LEDGER_AMOUNT_COLUMNS = (
    "cuotaEsperada",
    "totalTrans",
    "saldoCapitalActual",
    "totalDesembolso",
    "cobranzaTrans",
)


def missing_columns(df: DataFrame, required=REQUIRED_LEDGER_COLUMNS) -> list[str]:
    """Required names absent from ``df`` (exact, case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_required_columns(spark: SparkSession, df: DataFrame, required=REQUIRED_LEDGER_COLUMNS) -> DataFrame:
    """One row per required column: ``(column, present)``, all reported at once."""
    present = set(df.columns)
    schema = StructType([StructField("column", StringType(), False), StructField("present", BooleanType(), False)])
    return spark.createDataFrame([(c, c in present) for c in required], schema)


def require_columns(df: DataFrame, required=REQUIRED_LEDGER_COLUMNS) -> None:
    """Raise ``ValueError`` naming every missing required column."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError("ledger lacks required columns: " + ", ".join(missing))


def coerce_ledger(df: DataFrame, dates=LEDGER_DATE_COLUMNS, amounts=LEDGER_AMOUNT_COLUMNS) -> DataFrame:
    """Type date columns as TIMESTAMP_NTZ and amount columns as DOUBLE.

    Columns already typed are converted losslessly; absent columns are skipped;
    every other column passes unchanged and column order is kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name in dates:
            out.append(to_timestamp_ntz(F.col(name), types[name]).alias(name))
        elif name in amounts:
            out.append(to_double(F.col(name), types[name]).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def coercion_report(df: DataFrame, by=(), dates=LEDGER_DATE_COLUMNS, amounts=LEDGER_AMOUNT_COLUMNS) -> DataFrame:
    """Per date and amount column (and ``by`` group): null, unparseable and valid cells.

    One aggregation pass over the ledger; the counts of a column sum to its rows.
    """
    by = list(by)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c in list(dates) + list(amounts) if c in types]
    # Classify each cell once, then count the status codes.
    codes = []
    for i, c in enumerate(cols):
        status = date_cell_status(c, types[c]) if c in dates else amount_cell_status(c, types[c])
        codes.append(status.alias(f"_s{i}"))
    classified = df.select(*by, *codes)
    aggs = []
    for i, c in enumerate(cols):
        for code, kind in ((CELL_NULL, "null"), (CELL_BAD, "bad"), (CELL_VALID, "valid")):
            aggs.append(F.count_if(F.col(f"_s{i}") == code).alias(f"{c}__{kind}"))
    wide = classified.groupBy(*by).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__bad").alias("n_bad"),
                F.col(f"{c}__valid").alias("n_valid"),
            )
            for c in cols
        ]
    )
    return wide.select(*by, F.inline(rows))


def coerce_timestamps(df: DataFrame, cols, formats=None) -> DataFrame:
    """Parse the named columns to TIMESTAMP_NTZ; unparseable values become null.

    By default the ledger date rule applies. ``formats`` (Spark datetime
    patterns, tried in order) replaces it. Absent columns are skipped.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for c in cols:
        if c not in types:
            continue
        if formats:
            parsed = F.coalesce(*[F.try_to_timestamp(F.col(c).cast("string"), F.lit(fmt)) for fmt in formats]).cast("timestamp_ntz")
        else:
            parsed = to_timestamp_ntz(F.col(c), types[c])
        out = out.withColumn(c, parsed)
    return out


def coerce_numeric(df: DataFrame, cols, fill: float | None = None) -> DataFrame:
    """Parse the named columns to DOUBLE (invalid → null, then ``fill`` when given)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df
    for c in cols:
        if c not in types:
            continue
        v = to_double(F.col(c), types[c])
        out = out.withColumn(c, F.coalesce(v, F.lit(float(fill))) if fill is not None else v)
    return out


def normalize_key(df: DataFrame, col: str) -> DataFrame:
    """Loan id as text before grouping or joining; whole numbers print without '.0'."""
    return df.withColumn(col, loan_key(F.col(col), df.schema[col].dataType))
