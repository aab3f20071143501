"""Jobs for advisers and reviewers, and the audit of the warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import report_year
from ledgerlake.plans import accounts as A
from ledgerlake.plans import audit as AU
from ledgerlake.plans import behaviour as B
from ledgerlake.plans import identity as ID
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake


def _transactions(lake: Lake) -> DataFrame:
    return W.fact_transaction(lake.feed("account_operations"))


def _bridge(lake: Lake) -> DataFrame:
    return W.bridge_customer_account(lake.feed("party_accounts"))


def account_state_periods(spark: SparkSession, root: str) -> DataFrame:
    """Publish the periods in which an account's product, state and flags stayed the same."""
    lake = Lake(spark, root)
    return lake.publish("account_state_periods", A.account_state_periods(lake.feed("account_history")))


def unusual_operations(spark: SparkSession, root: str) -> DataFrame:
    """Publish operations far larger than the same account's past year, for review."""
    lake = Lake(spark, root)
    return lake.publish("unusual_operations", A.unusual_operations(_transactions(lake)))


def contact_to_trade(spark: SparkSession, root: str) -> DataFrame:
    """How often trading follows each kind of customer contact, beside how often it came before."""
    lake = Lake(spark, root)
    interactions = W.fact_interaction(lake.feed("interactions"), lake.feed("contacts"))
    return B.contact_to_trade(interactions, _transactions(lake), _bridge(lake))


def instruments_traded_together(spark: SparkSession, root: str) -> DataFrame:
    """Instruments that the same customers trade, to explain recommendations and show concentrated risks."""
    lake = Lake(spark, root)
    return B.instruments_traded_together(_transactions(lake), _bridge(lake))


def lapse_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Back-test the year before the report year, and publish the report year's forecast."""
    lake = Lake(spark, root)
    year = report_year(spark)
    forecast = lake.publish("lapse_forecast", B.lapse_forecast(_transactions(lake), _bridge(lake), year), ["snapshot_year"])
    return forecast.select("snapshot_year", "customer_id", "lapsed", "lapse_prob")


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    """Publish one trusted row per customer."""
    lake = Lake(spark, root)
    return lake.publish(
        "customer_master", ID.customer_master(lake.feed("contacts"), lake.feed("party_names"), lake.feed("parties"))
    )


def relationship_groups(spark: SparkSession, root: str) -> DataFrame:
    """Publish every customer's group, and return what each group holds."""
    lake = Lake(spark, root)
    bridge = _bridge(lake)
    groups = lake.publish("customer_groups", ID.customer_groups(bridge, lake.feed("contacts"), lake.feed("relations")))
    return ID.group_holdings(groups, bridge, W.fact_balance(lake.feed("positions")))


def warehouse_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count feed rows by what became of them, and keep those not fully loaded in a quarantine table."""
    lake = Lake(spark, root)
    audited = (
        AU.audited_operations(lake.feed("account_operations"))
        .unionByName(AU.audited_positions(lake.feed("positions")))
        .unionByName(AU.audited_interactions(lake.feed("interactions"), lake.feed("contacts")))
        .unionByName(AU.audited_links(lake.feed("party_accounts")))
    )
    lake.publish("load_quarantine", audited.filter(audited["reason"] != AU.LOADED))
    return AU.reason_counts(audited)
