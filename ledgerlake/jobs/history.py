"""Jobs that set operations beside their account's past, and keep track of what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import report_year
from ledgerlake.plans import accounts as A
from ledgerlake.plans import history as H
from ledgerlake.plans import loads as L
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake


def operation_account_state(spark: SparkSession, root: str) -> DataFrame:
    """Publish every operation with the product and state that its account had at the time."""
    lake = Lake(spark, root)
    periods = A.account_state_periods(lake.feed("account_history"))
    return lake.publish("operation_account_state", H.operation_account_state(W.fact_transaction(lake.feed("account_operations")), periods))


def operation_wealth_share(spark: SparkSession, root: str) -> DataFrame:
    """Publish every operation beside what its account was worth just before."""
    lake = Lake(spark, root)
    facts, balances = W.fact_transaction(lake.feed("account_operations")), W.fact_balance(lake.feed("positions"))
    return lake.publish("operation_wealth_share", H.operation_wealth_share(facts, balances))


def realised_gains(spark: SparkSession, root: str) -> DataFrame:
    """Publish the purchases that each sale closes, with gains and holding times."""
    lake = Lake(spark, root)
    return lake.publish("realised_gains", H.realised_gains(W.fact_transaction(lake.feed("account_operations"))))


def balance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish what the last month of the report year changed in the current-balance table."""
    lake = Lake(spark, root)
    month = f"{report_year(spark)}12"
    changes = L.balance_changes(spark, W.fact_balance(lake.feed("positions")), lake.path("balance_refresh"), month)
    return lake.publish("balance_changes", changes)
