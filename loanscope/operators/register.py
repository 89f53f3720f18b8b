"""Loan register operators: derived age and the join to the scores.

The register is nominally one row per loan but repeats: exact copies, loans
listed again in another workbook, padded ids. Duplicates are counted, never
removed, so every matching register row survives the join to the scores.
Ids compare as exact text: a trailing space or a leading zero prevents a
match, and a null id never matches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.functions.parsing import to_timestamp_ntz, wall_clock_micros
from loanscope.functions.stats import exact_quantiles
from loanscope.operators.scoring import COMPONENTS

REGISTER_KEY = "numeroCredito"
BIRTH_DATE = "fechaNacimiento"
DAYS_PER_YEAR = 365.25


def _as_of_column(as_of: str | datetime | Column | None) -> Column:
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(as_of).cast("timestamp_ntz")


def fractional_age(loans: DataFrame, as_of=None, birth_col: str = BIRTH_DATE) -> Column:
    """Whole days from birth to ``as_of`` divided by 365.25 (null for invalid dates)."""
    dtype = loans.schema[birth_col].dataType
    birth = to_timestamp_ntz(F.col(birth_col), dtype)
    elapsed = wall_clock_micros(_as_of_column(as_of)) - wall_clock_micros(birth)
    return F.floor(elapsed / 86_400_000_000) / DAYS_PER_YEAR


def derive_age(loans: DataFrame, as_of=None, birth_col: str = BIRTH_DATE, name: str = "age") -> DataFrame:
    """Add ``age``: whole years from the birth date, missing ones median-filled.

    Missing or invalid birth dates take the median of the *fractional* ages of
    all rows with valid dates (repeats included), then every age is truncated
    toward zero. Computed over the whole register before any join. When no
    birth date is valid the column is null everywhere; without a birth-date
    column the register is returned unchanged.
    """
    if birth_col not in loans.columns:
        return loans
    with_frac = loans.withColumn("_frac_age", fractional_age(loans, as_of, birth_col))
    median = exact_quantiles(with_frac, "_frac_age", [0.5], ["_median_age"]).agg(
        F.max("_median_age").alias("_median_age")
    )
    joined = with_frac.crossJoin(F.broadcast(median))
    age = F.coalesce(F.col("_frac_age"), F.col("_median_age")).cast("bigint")
    return joined.select(*loans.columns, age.alias(name))


def attach_scores(loans: DataFrame, scores: DataFrame, key: str = REGISTER_KEY) -> DataFrame:
    """Inner-join register rows to their loan's score and raw components.

    Every register column is kept (the register's own copy wins if it has a
    ``credito`` column); a register column named like a score column is
    refused rather than silently renamed.
    """
    metric_cols = ["risk_score", *COMPONENTS]
    clash = [c for c in metric_cols if c in loans.columns]
    if clash:
        raise ValueError("register columns clash with score columns: " + ", ".join(clash))
    s = scores.select(F.col("credito").alias("_score_key"), *metric_cols)
    joined = loans.join(s, loans[key] == s["_score_key"], "inner")
    return joined.select(*loans.columns, *metric_cols)


def unmatched_scores(scores: DataFrame, loans: DataFrame, key: str = REGISTER_KEY) -> DataFrame:
    """Scored loans with no register row (a null id is always unmatched)."""
    ids = loans.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    return scores.join(ids, scores["credito"] == ids["_k"], "left_anti")


def unscored_rows(loans: DataFrame, scores: DataFrame, key: str = REGISTER_KEY) -> DataFrame:
    """Register rows whose id matches no scored loan (null ids included)."""
    ids = scores.select(F.col("credito").alias("_k")).where(F.col("_k").isNotNull())
    return loans.join(ids, loans[key] == ids["_k"], "left_anti")


def outlier_details(loans: DataFrame, outliers: DataFrame, scores: DataFrame, key: str = REGISTER_KEY, keep: tuple = ()) -> DataFrame:
    """Register details of outlier loans: every matching register row with ``side``
    and the loan's score and raw components (exact-text join; null ids never match)."""
    tagged = outliers.select("credito", "side").join(scores.select("credito", "risk_score", *COMPONENTS), "credito")
    cols = list(keep) if keep else loans.columns
    joined = loans.join(tagged, loans[key] == tagged["credito"], "inner")
    return joined.select("side", *[loans[c] for c in cols], "risk_score", *COMPONENTS)
