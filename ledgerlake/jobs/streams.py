"""Streaming jobs over a folder of landed feed files.

Each job keeps its output and checkpoint under the lake's output folder; run
again, it resumes from the checkpoint and processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake
from ledgerlake.streaming import activity, flows, outcomes


def _paths(lake: Lake, name: str) -> tuple[str, str]:
    return lake.path(f"streams/{name}/table"), lake.path(f"streams/{name}/_checkpoint")


def stream_fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Append cleaned operations to the transaction fact as extract files arrive."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "fact_transaction")
    return flows.fact_transaction_stream(spark, root, out, ck)


def stream_customer_transaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keep each customer's operation count current as operations arrive."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "customer_transaction_counts")
    bridge = W.bridge_customer_account(lake.feed("party_accounts"))
    return flows.customer_transaction_count_stream(spark, root, bridge, out, ck)


def stream_latest_balances(spark: SparkSession, root: str) -> DataFrame:
    """Keep each account's latest valuation current as positions arrive."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "latest_balances")
    return flows.latest_balance_stream(spark, root, out, ck)


def stream_daily_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Count interactions per activity code and day as CRM events arrive, late ones included."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "daily_interactions")
    return flows.daily_interaction_stream(spark, root, lake.feed("contacts"), out, ck)


def stream_interaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Drop re-sent interaction rows before they reach the warehouse."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "interaction_dedup")
    return flows.interaction_dedup_stream(spark, root, out, ck)


def stream_late_operation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Load operations, routing those older than the watermark to quarantine."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "late_operations")
    return flows.late_operation_stream(spark, root, out, ck)


def stream_contact_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Group each contact's interactions into sessions as they arrive, late ones included."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "contact_sessions")
    return activity.contact_session_stream(spark, root, out, ck)


def stream_silent_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Raise one alert when an account that had operations falls silent."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "silent_accounts")
    return activity.silent_account_stream(spark, root, out, ck)


def stream_contact_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Attach to each interaction the customer's first trade of the next 30 days, or none."""
    lake = Lake(spark, root)
    out, ck = _paths(lake, "contact_outcomes")
    return outcomes.contact_outcome_stream(spark, root, lake.feed("contacts"), W.bridge_customer_account(lake.feed("party_accounts")), out, ck)
