"""Physical plans: pruning and pushdown reach the scan; no Python or Cartesian steps."""

from ledgerlake.jobs.customers import record_from_feeds
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_prunes_columns(spark, sf0001):
    facts = W.fact_transaction(Lake(spark, sf0001).feed("account_operations")).select("account_id", "quantity")
    plan = _plan(facts)
    assert "ReadSchema" in plan and "operation_name" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters" in plan


def test_record_plan_stays_in_the_jvm(spark, sf0001):
    plan = _plan(record_from_feeds(Lake(spark, sf0001), 2020))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
