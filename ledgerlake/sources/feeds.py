"""Declared schemas of the bank's feeds.

Every feed is read with its declared schema, never inferred: codes keep their
leading zeros and the text ``NULL`` stays text. Landed feeds are Parquet files
named ``<feed>.parquet`` under one root folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRM_FEEDS = ("contacts", "interactions", "relations", "party_names", "calendar_days")
CORE_BANKING_FEEDS = (
    "parties",
    "party_accounts",
    "accounts",
    "account_history",
    "positions",
    "account_operations",
    "instruments",
)

FEED_SCHEMAS: dict[str, str] = {
    "contacts": (
        "contact_id bigint, customer_code string, status string, "
        "client_phone_contact_frequency int, client_meeting_frequency int, "
        "meeting_frequency int, phone_contact_frequency int"
    ),
    "interactions": "contact_id bigint, activity_type string, activity_at string",
    "relations": "src_contact_id bigint, dst_contact_id bigint",
    "party_names": "customer_code string, full_name string",
    "calendar_days": (
        "date_key string, calendar_date date, year int, month int, day int, "
        "weekday int, is_business_day boolean"
    ),
    "parties": (
        "customer_code string, birth_year string, capacity_code string, birth_country string, "
        "title string, gender string, marital_status string, occupation_group string, "
        "occupation string, department string"
    ),
    "party_accounts": "account_code string, customer_code string, role string",
    "accounts": "account_code string, product_code string, product_name string, is_open string",
    "account_history": (
        "year_month string, account_code string, product_code string, is_open string, "
        "is_asv string, is_pledged string, account_state string"
    ),
    "positions": "account_code string, position_at string, securities_value string, cash_value string",
    "account_operations": (
        "account_code string, operation_code string, operation_name string, "
        "instrument_code string, quantity string, gross_amount string, effective_at string"
    ),
    "operation_deliveries": (
        "delivery_id bigint, delivered_on date, account_code string, operation_code string, "
        "instrument_code string, quantity string, gross_amount string, effective_at string"
    ),
    "instruments": (
        "instrument_code string, category string, instrument_name string, issuer string, "
        "issue_country string"
    ),
}


#: Streams skip files this much older than the newest one; a century, so none.
MAX_FILE_AGE = "36500d"


def feed_path(root: str, name: str) -> str:
    """Path of a landed feed file under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed feed with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(root, name))


def stream_feed(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed folder as a stream of appended files.

    The folder may hold one ``<feed>.parquet`` file or many ``<feed>*.parquet``
    files arriving over time; each new file is picked up exactly once, however old
    its timestamp is (copies keep the time of their original).
    """
    reader = (
        spark.readStream.schema(FEED_SCHEMAS[name])
        .option("pathGlobFilter", f"{name}*.parquet")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(root)
