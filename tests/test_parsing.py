import datetime as dt

import pytest

from loanscope.functions.parsing import level_text, parse_amount, parse_date


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-02-29", dt.datetime(2024, 2, 29)),
        ("2024-01-10 23:59:59", dt.datetime(2024, 1, 10, 23, 59, 59)),
        ("03/04/2024", dt.datetime(2024, 3, 4)),
        ("2024-03-10 02:30:00", dt.datetime(2024, 3, 10, 2, 30)),
        ("2023-02-29", None),
        ("2024-02-30", None),
        ("2024-1-5", None),
        ("25/12/2024", None),
        ("00/00/0000", None),
        ("2024-01-10 24:00:00", None),
        ("2024-01-10T10:00:00", None),
        ("", None),
        ("N/A", None),
        ("#N/D", None),
        ("pendiente", None),
        ("45123", None),
        (None, None),
    ],
)
def test_date_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_date("s").alias("d")).collect()[0]["d"]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [("350000", 350000.0), ("350000.25", 350000.25), ("-3", -3.0), ("0", 0.0), ("abc", None), ("NaN", None), ("12d", None),
     ("1.234.500", None), ("$350.000", None), ("", None), (" 5", None), ("1e5", None), (None, None)],
)
def test_amount_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_amount("s").alias("a")).collect()[0]["a"]
    assert got == expected


def test_level_text(spark):
    df = spark.createDataFrame([(2.0, True, 3, "Unión libre"), (2.5, False, None, " M")], "d double, b boolean, i int, s string")
    rows = df.select(*[level_text(c, df.schema[c].dataType).alias(c) for c in df.columns]).collect()
    assert tuple(rows[0]) == ("2", "true", "3", "Unión libre")
    assert tuple(rows[1]) == ("2.5", "false", None, " M")
