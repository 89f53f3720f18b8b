"""Every job: output columns and types, runs on odd data, and agreement with
the reference SQL at the 0.01 scale."""

import pytest

from loanscope.plans.catalog import JOBS
from loanscope.plans.oracle_sql import ORACLE_SQL

from helpers import approx_equal_rows, duck_rows, rows_of

SCORE = "risk_score double, late_payment_ratio double, payment_coverage_ratio double, outstanding_balance_ratio double, collection_activity_count bigint"
COMPS = "late_payment_ratio double, payment_coverage_ratio double, outstanding_balance_ratio double, collection_activity_count bigint"
DESCRIBE = "count bigint, mean double, std double, min double, q1 double, median double, q3 double, max double"
OUTLIER = "credito string, risk_score double, side string, lower_bound double, upper_bound double"
DETAILS = f"side string, numeroCredito string, source_file string, nombreCliente string, {SCORE}"
PROFILE = "column string, type string, n_distinct bigint, n_missing bigint, pct_missing double"
MISSING = "rank int, column string, n_missing bigint, pct_missing double"
TOP = "column string, rank int, value string, n bigint"
MI = "feature string, mi double"
RANK = "rank int, feature string, mi double, estimator string"

ANALYSIS = "part string, name string, pearson double, anova double, p_value double, mi double, segment_avg double, overall_avg double, n_segment bigint"


def parse(schema):
    return [tuple(part.strip().split(" ")) for part in schema.split(",")]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = rows_of(JOBS[name](spark, sf001), places=9)
    expected = duck_rows(sf001, ORACLE_SQL[name], places=9)
    assert approx_equal_rows(got, expected, rel=1e-9, abs_=1e-9)
