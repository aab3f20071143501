"""The streaming flows of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.merge import apply_version, merge_add, merge_latest, read_current
from ledgerlake.operators.relational import link_counts
from ledgerlake.functions import columns as C
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.loads import BALANCE_COLUMNS
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.sources.lake import latest_version, path_exists, read_version, write_version
from ledgerlake.streaming.runner import prefer_rocksdb_state, run_available, versioned_upsert

FACT_TRANSACTION_SCHEMA = (
    "account_id string, operation_code string, date_key string, instrument_id string, "
    "quantity double, gross_amount decimal(18,2)"
)

BALANCE_SCHEMA = "account_id string, date_key string, securities_value decimal(18,2), cash_value decimal(18,2)"


def fact_transaction_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Append cleaned operations to the transaction fact per micro-batch (exactly once)."""
    facts = W.fact_transaction(stream_feed(spark, source, "account_operations", max_files_per_trigger))
    run_available(facts.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, stop_after_batches)
    return spark.read.schema(FACT_TRANSACTION_SCHEMA).parquet(out)


def customer_transaction_count_stream(spark: SparkSession, source: str, bridge: DataFrame, out: str,
                                      checkpoint: str, max_files_per_trigger: int | None = None,
                                      stop_after_batches: int | None = None) -> DataFrame:
    """Running operation count per customer, kept current in the counts table per micro-batch.

    Each micro-batch is counted per account first (a hot account becomes one row per
    task), spread to holders with the bridge multiplicity, and added to the table's
    previous version. The table is the running state: batch ``n`` writes version ``n``
    from the version before it, so a batch re-run after a restart counts once.
    """
    facts = W.fact_transaction(stream_feed(spark, source, "account_operations", max_files_per_trigger))
    links = link_counts(bridge)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        per_account = (
            batch.filter(F.col("quantity").isNotNull())
            .groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("_ops"))
        )
        delta = (
            per_account.join(links, "account_id")
            .groupBy("customer_id")
            .agg(F.sum(F.col("_ops") * F.col("_links")).cast("bigint").alias("transaction_count"))
        )
        apply_version(batch.sparkSession, out, int(batch_id), delta,
                      lambda cur, d: merge_add(cur, d, "customer_id", "transaction_count"))

    run_available(facts.writeStream.foreachBatch(add_batch), checkpoint, stop_after_batches)
    empty = spark.createDataFrame([], "customer_id string, transaction_count bigint")
    return read_current(spark, out, empty).select("customer_id", "transaction_count")


def latest_balance_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Each account's latest valuation rows, upserted into the current-balance table per micro-batch."""
    facts = W.fact_balance(stream_feed(spark, source, "positions", max_files_per_trigger)).select(*BALANCE_COLUMNS)
    upsert = versioned_upsert(out, merge_latest)
    run_available(facts.writeStream.foreachBatch(upsert), checkpoint, stop_after_batches)
    return read_current(spark, out, spark.createDataFrame([], BALANCE_SCHEMA)).select(*BALANCE_COLUMNS)


def daily_interaction_stream(spark: SparkSession, source: str, contacts: DataFrame, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Interactions per activity code and day; late events update their day, none is dropped.

    Each micro-batch is counted per (contact, code, day) before meeting the contacts
    (the join only decides whether a row resolves to a customer), so a busy contact is
    one row per task; the counts are then added to the table's previous version.
    """
    rows = stream_feed(spark, source, "interactions", max_files_per_trigger)
    # Contact rows that resolve to a customer, per contact (a repeated contact row counts again).
    resolved = contacts.filter(C.is_present("customer_code")).groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("_m")
    )
    keys = ["activity_code", "date_key"]

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(
            "contact_id",
            C.prefix_code("activity_type", 2).alias("activity_code"),
            C.day_key("activity_at").alias("date_key"),
        ).dropna()
        per_contact = keyed.groupBy("contact_id", *keys).agg(F.count(F.lit(1)).alias("_n"))
        delta = (
            per_contact.join(resolved, "contact_id")
            .groupBy(*keys)
            .agg(F.sum(F.col("_n") * F.col("_m")).cast("bigint").alias("interactions"))
        )
        apply_version(batch.sparkSession, out, int(batch_id), delta,
                      lambda cur, d: merge_add(cur, d, keys, "interactions"))

    run_available(rows.writeStream.foreachBatch(add_batch), checkpoint, stop_after_batches)
    empty = spark.createDataFrame([], "activity_code string, date_key string, interactions bigint")
    return read_current(spark, out, empty).select("activity_code", "date_key", "interactions")


def interaction_dedup_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Drop re-sent interaction rows (equal in all columns, nulls equal) before they reach the warehouse.

    Every distinct row seen is kept in state, so the result does not depend on arrival order.
    """
    prefer_rocksdb_state(spark)
    rows = stream_feed(spark, source, "interactions", max_files_per_trigger)
    unique = rows.dropDuplicates(["contact_id", "activity_type", "activity_at"])
    run_available(unique.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, stop_after_batches)
    return spark.read.schema("contact_id bigint, activity_type string, activity_at string").parquet(out)


def late_operation_stream(spark: SparkSession, source: str, out: str, checkpoint: str, lateness_days: int = 30,
                          max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Load operations into the fact table, routing those dated before the watermark to quarantine.

    The watermark is the latest effective date seen in earlier micro-batches minus
    ``lateness_days``; it is kept per batch in a small versioned table, so a re-run
    batch routes its rows exactly as before. Rows of one batch are judged against
    the watermark at the start of that batch.
    """
    facts = W.fact_transaction(stream_feed(spark, source, "account_operations", max_files_per_trigger))
    marks = f"{out}/_watermark"

    def route(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        previous = latest_version(session, marks, below=int(batch_id))
        mark = read_version(session, marks, previous).first()["mark"] if previous is not None else None
        dated = batch.withColumn("_day", F.try_to_timestamp(F.col("date_key"), F.lit("yyyyMMdd")).cast("date"))
        if mark is None:
            late = F.lit(False)
        else:
            late = F.coalesce(F.col("_day") < F.date_sub(F.lit(mark), lateness_days), F.lit(False))
        routed = dated.withColumn("_late", late).withColumn("batch_id", F.lit(int(batch_id))).cache()
        for table, is_late in (("fact", False), ("quarantine", True)):
            (
                routed.filter(F.col("_late") == F.lit(is_late)).drop("_day", "_late")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(f"{out}/{table}")
            )
        # A mistyped day in the future must not send everything after it to quarantine.
        newest = routed.where(F.col("_day") <= F.current_date()).agg(F.max("_day").alias("m")).first()["m"]
        candidates = [d for d in (mark, newest) if d is not None]
        new_mark = max(candidates) if candidates else None
        write_version(session.createDataFrame([(new_mark,)], "mark date"), marks, int(batch_id))
        routed.unpersist()

    run_available(facts.writeStream.foreachBatch(route), checkpoint, stop_after_batches)
    schema = f"{FACT_TRANSACTION_SCHEMA}, batch_id int"

    def table(name: str) -> DataFrame:
        path = f"{out}/{name}"
        rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
        return rows.withColumn("destination", F.lit(name))

    return table("fact").unionByName(table("quarantine"))


# Equivalent SQL (DuckDB) of the de-duplicated interaction stream's final table.
INTERACTION_DEDUP_SQL = "SELECT DISTINCT contact_id, activity_type, activity_at FROM interactions"
