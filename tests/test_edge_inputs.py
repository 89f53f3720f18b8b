"""Cells, dates and parameter tables at the edge of what the jobs accept. All rows are made up."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanscope.functions.parsing import loan_key
from loanscope.operators import cleaning, ordering, quality, register, scoring, segments
from loanscope.sources.tables import SCENARIOS, read_table, LEDGER


def test_dates_and_amounts_refuse_a_final_line_break_and_year_zero(spark):
    rows = [("2024-01-10", "350"), ("2024-01-10\n", "350\n"), ("0000-01-10", "-3.5"), ("01/10/2024\n", "3."), ("01/10/0000", None)]
    df = spark.createDataFrame(rows, "d string, a string")
    typed = cleaning.coerce_numeric(cleaning.coerce_timestamps(df, ["d"]), ["a"]).collect()
    assert [r.d is not None for r in typed] == [True, False, False, False, False]
    assert [r.a for r in typed] == [350.0, None, -3.5, None, None]


def test_a_missing_numeric_key_stays_missing(spark):
    df = spark.createDataFrame([(12.0,), (float("nan"),), (None,)], "k double")
    assert [r[0] for r in df.select(loan_key("k", DoubleType())).collect()] == ["12", None, None]


@pytest.mark.parametrize("zone", ["America/Bogota", "UTC", "Asia/Kolkata"])
def test_age_in_days_does_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("1992-05-03",), ("1992-05-03 12:00:00",)], "fechaNacimiento string")
        days = [round(r[0] * 365.25) for r in df.select(register.fractional_age(df, "2024-01-01 06:00:00")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [11565, 11564]


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "t string")
    assert quality.approx_distinct_profile(df).first()["n_distinct_approx"] == 3


def test_no_scenarios_segments_or_rows_of_the_category(spark, sf0001):
    ledger = read_table(spark, sf0001, LEDGER)
    assert scoring.scenario_scores(ledger, read_table(spark, sf0001, SCENARIOS).limit(0)).count() == 0
    periods = scoring.grace_sensitivity(ledger.limit(0)).collect()
    assert sorted(r.grace_days for r in periods) == list(range(31)) and {r.late_rows for r in periods} == {0}
    scored = spark.range(3).select(*[F.lit(0.5).alias(m) for m in segments.METRICS])
    assert segments.batch_segment_performance(scored, scored, {}).count() == 0
    assert segments.batch_segment_tests(scored, {}).count() == 0


def test_positions_without_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(400_000).select((F.col("id") % 3).alias("g"), F.rand(1).alias("v"))
        found = ordering.positions_within(df, ["g"], ["v"]).groupBy("g").agg(F.count_distinct("position").alias("n"), F.max("position").alias("top"), F.count(F.lit(1)).alias("rows"))
        assert all(r.n == r.top == r.rows for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
