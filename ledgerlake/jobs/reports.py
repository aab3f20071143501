"""Report and feature-preparation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs import report_year
from ledgerlake.jobs.customers import customer_record_table
from ledgerlake.plans import customers as CU
from ledgerlake.plans import features as FE
from ledgerlake.plans import reports as R
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake


def _bridge(lake: Lake) -> DataFrame:
    return W.bridge_customer_account(lake.feed("party_accounts"))


def _transactions(lake: Lake) -> DataFrame:
    return W.fact_transaction(lake.feed("account_operations"))


def customer_monthly_operations(spark: SparkSession, root: str) -> DataFrame:
    """Operations and gross amount per customer and month."""
    lake = Lake(spark, root)
    return R.customer_monthly_operations(_bridge(lake), _transactions(lake))


def customer_monthly_balances(spark: SparkSession, root: str) -> DataFrame:
    """Accounts valued and total securities and cash per customer and valuation day."""
    lake = Lake(spark, root)
    return R.customer_monthly_balances(_bridge(lake), W.fact_balance(lake.feed("positions")))


def instrument_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trades, trading customers, quantity and gross amount per instrument."""
    lake = Lake(spark, root)
    return R.instrument_activity(_transactions(lake), _bridge(lake))


def approx_customers_per_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trading customers per instrument (HyperLogLog++)."""
    lake = Lake(spark, root)
    return R.approx_customers_per_instrument(_transactions(lake), _bridge(lake))


def top_traded_instruments(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most traded known instruments with their catalogue names."""
    lake = Lake(spark, root)
    return R.top_traded_instruments(_transactions(lake), W.dim_instrument(lake.feed("instruments")))


def product_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, open and pledged account-months per product and month."""
    lake = Lake(spark, root)
    return R.product_month_summary(W.fact_account_month(lake.feed("account_history")))


def interaction_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Interactions and distinct customers per activity code and month."""
    lake = Lake(spark, root)
    return R.interaction_monthly_volume(W.fact_interaction(lake.feed("interactions"), lake.feed("contacts")))


def shared_account_holders(spark: SparkSession, root: str) -> DataFrame:
    """Accounts held by two or more customers, with links and roles."""
    return R.shared_account_holders(_bridge(Lake(spark, root)))


def customers_with_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension rows of customers linked to at least one account."""
    lake = Lake(spark, root)
    dim = W.dim_customer(lake.feed("contacts"), lake.feed("party_names"), lake.feed("parties"),
                         as_of_year=report_year(spark))
    return R.customers_with_accounts(dim, _bridge(lake))


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of customer cash and securities balances."""
    lake = Lake(spark, root)
    balances = CU.customer_current_balances(lake.feed("accounts"), _bridge(lake),
                                            W.fact_balance(lake.feed("positions")))
    return R.approx_balance_quantiles(balances)


def customer_activity_recency(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and volume of each customer's operations in the report year."""
    lake = Lake(spark, root)
    return R.customer_activity_recency(_bridge(lake), _transactions(lake), as_of_year=report_year(spark))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Open accounts without operations in the report year, with latest valuation and holders."""
    lake = Lake(spark, root)
    return R.dormant_accounts(lake.feed("accounts"), _bridge(lake), _transactions(lake),
                              W.fact_balance(lake.feed("positions")), as_of_year=report_year(spark))


def customer_profile_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min and max of each customer-record feature."""
    return R.customer_profile_stats(customer_record_table(spark, root))


def pearson_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of the seven base features over fully labelled records."""
    return FE.pearson_correlations(customer_record_table(spark, root))


def spearman_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Spearman matrix of the seven base features over fully labelled records."""
    return FE.spearman_correlations(customer_record_table(spark, root))


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered codes of each categorical customer attribute."""
    return FE.category_index(customer_record_table(spark, root))


def hash_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic 70/30 split of the customer records by key hash."""
    return FE.hash_train_test_split(customer_record_table(spark, root))


def centered_segment_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven segmentation features with their means subtracted."""
    return FE.centered_features(FE.segment_input(customer_record_table(spark, root)))


def scaled_segment_features(spark: SparkSession, root: str) -> DataFrame:
    """The six segmentation features divided by their standard deviations."""
    return FE.scaled_features(FE.segment_input(customer_record_table(spark, root)))


def l1_normalized_features(spark: SparkSession, root: str) -> DataFrame:
    """The seven segmentation features divided by each row's L1 norm."""
    return FE.l1_normalized(FE.segment_input(customer_record_table(spark, root)))
