"""Landing, export, publishing and incremental-load jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.jobs import report_year
from ledgerlake.jobs.customers import record_from_feeds
from ledgerlake.plans import erasure as E
from ledgerlake.plans import loads as L
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.inference import infer_types
from ledgerlake.sources.documents import export_documents, read_documents
from ledgerlake.sources.extracts import write_extract
from ledgerlake.sources.feeds import CORE_BANKING_FEEDS, CRM_FEEDS, FEED_SCHEMAS
from ledgerlake.sources.lake import Lake, latest_version


def ingest_crm_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land the five CRM feeds unchanged, one lake table each."""
    lake = Lake(spark, root)
    return L.land_feeds(spark, root, lake.path("lake"), CRM_FEEDS)


def ingest_core_banking_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land the seven core-banking feeds unchanged, one lake table each."""
    lake = Lake(spark, root)
    return L.land_feeds(spark, root, lake.path("lake"), CORE_BANKING_FEEDS)


def extract_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the operations feed as `;` extract files in parallel and read them back as text."""
    lake = Lake(spark, root)
    return L.extract_roundtrip(lake.feed("account_operations"), lake.path("extracts/account_operations"),
                               FEED_SCHEMAS["account_operations"])


def export_search_documents(spark: SparkSession, root: str) -> DataFrame:
    """Publish the accounts table as bulk-index files and return the document lines written."""
    lake = Lake(spark, root)
    path = lake.path("search/accounts")
    export_documents(lake.feed("accounts"), "accounts", path)
    return read_documents(spark, "accounts", path)


def publish_record_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the record as a `;` snapshot file, then publish it as the typed model-input table."""
    lake = Lake(spark, root)
    snapshot = lake.path("snapshots/customer_record")
    write_extract(record_from_feeds(lake, report_year(spark)), snapshot)
    return L.publish_snapshot(spark, snapshot, lake)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Nightly rebuild of the 13 warehouse tables for the report year."""
    return L.refresh_warehouse(Lake(spark, root), as_of_year=report_year(spark))


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse, which brings back everyone in the feeds, and remove former customers from it."""
    refresh_warehouse(spark, root)
    lake = Lake(spark, root)
    return E.erase_customers(lake, E.former_customers(lake.feed("contacts")))


def incremental_operation_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the transaction fact one effective month at a time into a month-partitioned table."""
    lake = Lake(spark, root)
    facts = W.fact_transaction(lake.feed("account_operations"))
    staged = lake.path("staging/operations_by_month")
    # The load schedule: one entry per month present, read from the staged partitions.
    months = L.stage_by(L.with_month(facts), "month", staged)
    source = L.read_staged(spark, staged, L.with_month(facts), "month")
    path = lake.path("fact_transaction_by_month")
    for month in months:
        L.load_operation_month(source, path, month)
    loaded = L.read_staged(spark, path, L.with_month(facts), "month")
    return loaded.select(*facts.columns, F.substring("date_key", 1, 6).alias("month"))


def merge_current_balances(spark: SparkSession, root: str) -> DataFrame:
    """Upsert valuations month by month into the current-balance table."""
    lake = Lake(spark, root)
    lake.checkpoint_dir()
    fb = W.fact_balance(lake.feed("positions"))
    return L.merge_balance_batches(spark, fb, lake.path("current_balances_merged"))


def upsert_customer_record(spark: SparkSession, root: str) -> DataFrame:
    """Publish the previous year's record, then merge this year's build into it by customer."""
    lake = Lake(spark, root)
    year = report_year(spark)
    path = lake.path("published_record")
    if latest_version(spark, path) is None:
        L.upsert_record(spark, path, record_from_feeds(lake, year - 1))
    return L.upsert_record(spark, path, record_from_feeds(lake, year))


def infer_feed_types(spark: SparkSession, root: str) -> DataFrame:
    """The type of every text column of the landed feeds, with how many values don't fit."""
    lake = Lake(spark, root)
    texts = [name for name, schema in FEED_SCHEMAS.items() if " string" in schema]
    return reduce(DataFrame.unionByName, [infer_types(lake.feed(name), name) for name in texts])
