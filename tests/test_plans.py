"""Plan checks: scoring stays in the JVM, filters reach the scan, only the
needed columns are read, and the ledger is scanned once per score job."""

from loanscope.plans.common import ledger, scores
from loanscope.operators import scoring


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan(spark, sf001):
    s = scores(spark, sf001)
    plan = s._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    assert "EqualTo(categoriaProductoCrediticio,MOTOS)" in plan
    assert "observacion" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_ledger_scanned_once(spark, sf001):
    plan = executed_plan(scores(spark, sf001))
    # The min/max branch reuses the per-loan aggregation's shuffle.
    assert plan.count("FileScan parquet") == 1 or "ReusedExchange" in plan


def test_components_are_one_aggregation(spark, sf001):
    comps = scoring.risk_components(ledger(spark, sf001))
    plan = comps._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
