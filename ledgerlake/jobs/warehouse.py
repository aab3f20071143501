"""Warehouse jobs: one published table per dimension, bridge and fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import report_year
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: contacts with names and parties, age and defaults."""
    lake = Lake(spark, root)
    df = W.dim_customer(lake.feed("contacts"), lake.feed("party_names"), lake.feed("parties"),
                        as_of_year=report_year(spark))
    return lake.publish("dim_customer", df)


def build_dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension: every distinct account code of the ownership feed."""
    lake = Lake(spark, root)
    return lake.publish("dim_account", W.dim_account(lake.feed("party_accounts")))


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: the calendar feed unchanged."""
    lake = Lake(spark, root)
    return lake.publish("dim_date", W.dim_date(lake.feed("calendar_days")))


def build_dim_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Instrument dimension with defaults and the unknown member."""
    lake = Lake(spark, root)
    return lake.publish("dim_instrument", W.dim_instrument(lake.feed("instruments")))


def build_dim_operation(spark: SparkSession, root: str) -> DataFrame:
    """Operation dimension: distinct codes with their names."""
    lake = Lake(spark, root)
    return lake.publish("dim_operation", W.dim_operation(lake.feed("account_operations")))


def build_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: distinct code and name pairs with the token replaced."""
    lake = Lake(spark, root)
    return lake.publish("dim_product", W.dim_product(lake.feed("accounts")))


def build_dim_activity_type(spark: SparkSession, root: str) -> DataFrame:
    """Activity-type dimension: distinct types with their two-letter code."""
    lake = Lake(spark, root)
    return lake.publish("dim_activity_type", W.dim_activity_type(lake.feed("interactions")))


def build_bridge_customer_account(spark: SparkSession, root: str) -> DataFrame:
    """Bridge of account, customer and role links."""
    lake = Lake(spark, root)
    return lake.publish("bridge_customer_account", W.bridge_customer_account(lake.feed("party_accounts")))


def build_fact_account_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly account fact with typed flags."""
    lake = Lake(spark, root)
    return lake.publish("fact_account_month", W.fact_account_month(lake.feed("account_history")))


def build_fact_balance(spark: SparkSession, root: str) -> DataFrame:
    """Balance fact with day keys, repeats and undated rows kept."""
    lake = Lake(spark, root)
    return lake.publish("fact_balance", W.fact_balance(lake.feed("positions")))


def build_fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Transaction fact with day keys, defaults and rejected bad keys."""
    lake = Lake(spark, root)
    return lake.publish("fact_transaction", W.fact_transaction(lake.feed("account_operations")))


def build_fact_interaction(spark: SparkSession, root: str) -> DataFrame:
    """Interaction fact resolved to customers."""
    lake = Lake(spark, root)
    return lake.publish(
        "fact_interaction", W.fact_interaction(lake.feed("interactions"), lake.feed("contacts"))
    )
