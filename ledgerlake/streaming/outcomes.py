"""Which contacts lead to a trade, from a stream of contacts and one of operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.behaviour import trade_days
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.sources.lake import latest_version, path_exists, read_version, write_version
from ledgerlake.streaming.runner import run_available

CONTACT = ["customer_id", "date_key", "activity_code"]
CONTACT_SCHEMA = "customer_id string, date_key string, activity_code string, day int, copies bigint"
TRADE_SCHEMA = "customer_id string, day int"
#: How many days interactions and operations may arrive after their own day.
LATE_INTERACTIONS, LATE_OPERATIONS = 200, 400


def _with_first_trade(contacts: DataFrame, trades: DataFrame, days: int) -> DataFrame:
    """``first_trade_on`` of each contact: its customer's first trade on the ``days`` after it, or null."""
    events = contacts.withColumn("_trade", F.lit(None).cast("int")).unionByName(trades.withColumn("_trade", F.col("day")), allowMissingColumns=True)
    ahead = Window.partitionBy("customer_id").orderBy("day").rangeBetween(1, days)
    first = F.date_format(F.date_from_unix_date(F.min("_trade").over(ahead)), "yyyyMMdd")
    return events.withColumn("first_trade_on", first).where("copies is not null").drop("_trade")


def contact_outcome_stream(spark: SparkSession, source: str, contacts: DataFrame, bridge: DataFrame, out: str, checkpoint: str, days: int = 30,
                           max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Every interaction with its customer's first trade on the ``days`` after it, or none.

    Either stream may be ahead. An interaction waits until no late operation can change
    its outcome, which is then written once; a trade is kept as long as an interaction
    may still look for it. What waits is reduced to customers and days, and stored in a
    version per micro-batch, so a batch that runs again after a restart changes nothing.
    Interactions without a real day are left out. Returns the final outcomes and, as
    they stand, those that wait.
    """
    feeds = [stream_feed(spark, source, name, max_files_per_trigger).withColumn("_feed", F.lit(name)) for name in ("interactions", "account_operations")]
    waiting, traded, marks, finished = (f"{out}/{name}" for name in ("waiting", "trades", "clocks", "finished"))

    def newest(rows: DataFrame, before: int | None) -> int | None:
        # A mistyped day in the future must not end the waiting.
        last = rows.where(F.col("day") <= F.unix_date(F.current_date())).agg(F.max("day")).first()[0]
        return max((d for d in (last, before) if d is not None), default=None)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        session, number = batch.sparkSession, int(batch_id)
        batch = batch.cache()
        met = W.fact_interaction(batch.where("_feed = 'interactions'").select("contact_id", "activity_type", "activity_at"), contacts)
        met = met.withColumn("day", C.day_number("date_key")).where("day is not null").groupBy(*CONTACT, "day").agg(F.count("*").alias("copies"))
        trades = trade_days(W.fact_transaction(batch.where("_feed = 'account_operations'")), bridge)
        contact_clock, trade_clock = newest(met, None), newest(trades, None)
        previous = latest_version(session, marks, below=number)
        if previous is not None:
            clocks = read_version(session, marks, previous).first()
            contact_clock, trade_clock = newest(met, clocks["contacts"]), newest(trades, clocks["trades"])
            met = met.unionByName(read_version(session, waiting, previous))
            trades = trades.unionByName(read_version(session, traded, previous)).distinct()
        outcomes = _with_first_trade(met, trades, days).cache()
        # Operations up to this day have all arrived.
        settled = -1 if trade_clock is None else trade_clock - LATE_OPERATIONS - days
        final = F.col("day") < settled
        (
            outcomes.where(final).withColumn("batch_id", F.lit(number)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(finished)
        )
        write_version(outcomes.where(~final).drop("first_trade_on"), waiting, number)
        wanted = min(settled, -1 if contact_clock is None else contact_clock - LATE_INTERACTIONS)
        write_version(trades.where(F.col("day") > wanted), traded, number)
        # Written last: a version counts only once its state is complete.
        write_version(session.createDataFrame([(contact_clock, trade_clock)], "contacts int, trades int"), marks, number)
        outcomes.unpersist()
        batch.unpersist()

    both = feeds[0].unionByName(feeds[1], allowMissingColumns=True)
    run_available(both.writeStream.foreachBatch(add_batch), checkpoint, stop_after_batches)
    version = latest_version(spark, marks)
    if version is None:
        return spark.createDataFrame([], "customer_id string, date_key string, activity_code string, first_trade_on string")
    rows = _with_first_trade(read_version(spark, waiting, version), read_version(spark, traded, version), days)
    if path_exists(spark, finished):
        rows = rows.unionByName(spark.read.schema(f"{CONTACT_SCHEMA}, first_trade_on string").parquet(finished).select(*rows.columns))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select(*CONTACT, "first_trade_on")
