"""Customer feature, label and record jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import report_year
from ledgerlake.plans import customers as CU
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake

RECORD_FEEDS = (
    "contacts", "party_names", "parties", "party_accounts", "accounts",
    "account_history", "positions", "interactions",
)


def record_from_feeds(lake: Lake, as_of_year: int) -> DataFrame:
    """The customer record built from the landed feeds (not published)."""
    feeds = {name: lake.feed(name) for name in RECORD_FEEDS}
    return CU.customer_record(**feeds, operations=lake.feed("account_operations"), as_of_year=as_of_year)


def build_customer_record(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: publish the customer record for the report year."""
    lake = Lake(spark, root)
    return lake.publish("customer_record", record_from_feeds(lake, report_year(spark)))


def customer_record_table(spark: SparkSession, root: str) -> DataFrame:
    """The customer record as model input, materialised once in the shared checkpoint folder.

    Reliable checkpoint files are never overwritten by another job, so frames
    derived from them stay readable however jobs interleave.
    """
    lake = Lake(spark, root)
    lake.checkpoint_dir()
    return record_from_feeds(lake, report_year(spark)).checkpoint(eager=True)


def customer_pledge_months(spark: SparkSession, root: str) -> DataFrame:
    """Pledged account-months per customer, over every bridge row of every account."""
    lake = Lake(spark, root)
    bridge = W.bridge_customer_account(lake.feed("party_accounts"))
    return CU.customer_pledges(bridge, W.fact_account_month(lake.feed("account_history")))


def customer_tenure_products(spark: SparkSession, root: str) -> DataFrame:
    """Years since each customer's oldest account appeared, and first-month account rows."""
    lake = Lake(spark, root)
    bridge = W.bridge_customer_account(lake.feed("party_accounts"))
    return CU.customer_tenure(bridge, W.fact_account_month(lake.feed("account_history")),
                              as_of_year=report_year(spark))


def _current_balances(lake: Lake) -> DataFrame:
    bridge = W.bridge_customer_account(lake.feed("party_accounts"))
    return CU.customer_current_balances(lake.feed("accounts"), bridge, W.fact_balance(lake.feed("positions")))


def customer_current_balances(spark: SparkSession, root: str) -> DataFrame:
    """Open flags, securities and cash summed over each customer's latest valuations."""
    return _current_balances(Lake(spark, root))


def customer_transaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Booked operations per customer, once per bridge row of their account."""
    lake = Lake(spark, root)
    bridge = W.bridge_customer_account(lake.feed("party_accounts"))
    return CU.customer_transactions(bridge, W.fact_transaction(lake.feed("account_operations")))


def customer_interaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logged interactions of every type per customer."""
    lake = Lake(spark, root)
    return CU.customer_interactions(W.fact_interaction(lake.feed("interactions"), lake.feed("contacts")))


def customer_credit_labels(spark: SparkSession, root: str) -> DataFrame:
    """Credit label per parties row, from the complex-product capacity code."""
    return CU.credit_labels(Lake(spark, root).feed("parties"))


def customer_churn_labels(spark: SparkSession, root: str) -> DataFrame:
    """Churn label per customer: near-empty balances and no open account."""
    return CU.churn_labels(_current_balances(Lake(spark, root)))
