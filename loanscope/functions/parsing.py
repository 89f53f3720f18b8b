"""Parsing rules for spreadsheet text cells.

Branch workbooks deliver every cell as text. A date cell is valid only in one
of three layouts and only when it names a real calendar date and time; an
amount cell is valid only as an optional minus sign, digits and an optional
decimal part. Everything else (``N/A``, ``#N/D``, ``12d``, ``1.234.500``,
``$350.000``, day-first dates, serial numbers) is invalid and becomes null.

Dates become ``TIMESTAMP_NTZ`` (no time zone), so the wall time is kept
exactly whatever the session time zone, and daylight saving cannot move a
deadline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    DoubleType,
    FloatType,
    DecimalType,
)

# Accepted date layouts: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, MM/dd/yyyy.
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:[0-5]\d)?\z"
US_DATE_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4}\z"
US_DATE_REWRITE = (r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2")
# Accepted amount layout: optional '-', digits, optionally '.' and digits.
AMOUNT_PATTERN = r"^-?\d+(\.\d+)?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Text → TIMESTAMP_NTZ under the ledger date rule; invalid text → null.

    One anchored pattern per layout checks the shape; month-first dates are
    rewritten to ISO order, and the cast to TIMESTAMP_NTZ rejects dates and
    times that do not exist (month 13, February 30, hour 24). A date without
    a time of day is midnight.
    """
    s = _as_col(c).cast("string")
    canonical = F.when(s.rlike(ISO_DATE_PATTERN), s).when(
        s.rlike(US_DATE_PATTERN), F.regexp_replace(s, US_DATE_REWRITE[0], US_DATE_REWRITE[1])
    )
    return canonical.try_cast("timestamp_ntz")


def wall_clock_micros(t: Column) -> Column:
    """A TIMESTAMP_NTZ as microseconds since 1970-01-01 00:00; no time zone takes part."""
    days = F.datediff(t.cast("date"), F.lit("1970-01-01")).cast("bigint")
    minutes = (days * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def to_timestamp_ntz(c: Column | str, dtype: DataType) -> Column:
    """Coerce a column of any type to TIMESTAMP_NTZ (text goes through :func:`parse_date`)."""
    col = _as_col(c)
    if isinstance(dtype, TimestampNTZType):
        return col
    if isinstance(dtype, TimestampType):
        return col.cast("timestamp_ntz")
    return parse_date(col)


def amount_is_valid(c: Column | str) -> Column:
    return _as_col(c).cast("string").rlike(AMOUNT_PATTERN)


def parse_amount(c: Column | str) -> Column:
    """Text → DOUBLE under the ledger amount rule; invalid text → null."""
    s = _as_col(c).cast("string")
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast("double"))


def to_double(c: Column | str, dtype: DataType) -> Column:
    """Coerce a column of any type to DOUBLE; NaN becomes null."""
    col = _as_col(c)
    if isinstance(dtype, BooleanType):
        return col.cast("int").cast("double")
    if isinstance(dtype, NumericType):
        d = col.cast("double")
        return F.when(~F.isnan(d), d)
    return parse_amount(col)


# Cell status codes used by validation reports.
CELL_NULL, CELL_BAD, CELL_VALID = 0, 1, 2


def date_cell_status(c: Column | str, dtype: DataType) -> Column:
    """CELL_NULL, CELL_BAD or CELL_VALID for a date cell."""
    col = _as_col(c)
    return F.when(col.isNull(), CELL_NULL).when(to_timestamp_ntz(col, dtype).isNull(), CELL_BAD).otherwise(CELL_VALID)


def amount_cell_status(c: Column | str, dtype: DataType) -> Column:
    """CELL_NULL, CELL_BAD or CELL_VALID for an amount cell."""
    col = _as_col(c)
    return F.when(col.isNull(), CELL_NULL).when(to_double(col, dtype).isNull(), CELL_BAD).otherwise(CELL_VALID)


def loan_key(c: Column | str, dtype: DataType) -> Column:
    """A loan id as text. Whole numbers print without a decimal point."""
    col = _as_col(c)
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        text = F.when(col == F.floor(col), col.cast("bigint").cast("string")).otherwise(col.cast("string"))
        return text if isinstance(dtype, DecimalType) else F.when(~F.isnan(col), text)
    return col.cast("string")


def level_text(c: Column | str, dtype: DataType) -> Column:
    """A feature value as a level label.

    Whole numbers print without a decimal point, booleans as 'true'/'false',
    text unchanged; other values use Spark's text form.
    """
    col = _as_col(c)
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, BooleanType):
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    if isinstance(dtype, (DoubleType, FloatType, DecimalType)):
        whole = (col == F.floor(col)) & (F.abs(col) < F.lit(9.0e18))
        return F.when(whole, col.cast("bigint").cast("string")).otherwise(col.cast("string"))
    return col.cast("string")


def numeric_level_text(value: Column, is_boolean: Column) -> Column:
    """Level label of a numeric feature held as DOUBLE (booleans stored as 1/0)."""
    whole = (value == F.floor(value)) & (F.abs(value) < F.lit(9.0e18))
    text = F.when(whole, value.cast("bigint").cast("string")).otherwise(value.cast("string"))
    return (
        F.when(is_boolean & (value == 1.0), F.lit("true"))
        .when(is_boolean & (value == 0.0), F.lit("false"))
        .otherwise(text)
    )
