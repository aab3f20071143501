"""Streams that watch when contacts and accounts are active: sessions of interactions, and silences."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.functions import columns as C
from ledgerlake.sources.feeds import stream_feed
from ledgerlake.sources.lake import latest_version, path_exists, read_version, write_version
from ledgerlake.streaming.runner import prefer_rocksdb_state, run_available

DAY = 86400
SESSION_SCHEMA = "contact_id bigint, started_at string, ended_at string, interaction_count bigint"
OPEN_SCHEMA = "contact_id bigint, activity_type string, activity_at string, _at bigint"
ALERT_SCHEMA = "account_id string, last_delivered_on date, alert_on date"


def _in_sessions(rows: DataFrame, gap_days: int) -> DataFrame:
    """Each row with the times ``started_at`` and ``ended_at`` of its session."""
    line = Window.partitionBy("contact_id").orderBy("_at")
    joins = F.coalesce(F.col("_at") - F.lag("_at").over(line) <= gap_days * DAY, F.lit(False))
    started = rows.withColumn("_starts", F.when(~joins, F.col("activity_at"))).withColumn("started_at", F.max("_starts").over(line))
    return started.withColumn("ended_at", F.max("activity_at").over(Window.partitionBy("contact_id", "started_at"))).drop("_starts")


def _sessions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("contact_id", "started_at", "ended_at").agg(F.count("*").alias("interaction_count"))


def contact_session_stream(spark: SparkSession, source: str, out: str, checkpoint: str, gap_days: int = 30, lateness_days: int = 200,
                           max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Interactions of each contact in sessions, in which none is more than ``gap_days`` after the one before.

    Late interactions can extend a session or join two. The watermark is the newest time
    of earlier micro-batches less ``lateness_days``; older interactions are not taken
    any more. A session that no row above the watermark can reach is written once and
    given up; only the interactions of the others are kept as state, in a version per
    micro-batch, so a batch that runs again after a restart gives the same sessions.
    Returns the finished sessions and, as they stand, those still open.
    """
    feed = stream_feed(spark, source, "interactions", max_files_per_trigger)
    timed = feed.withColumn("_at", C.written_seconds("activity_at")).where("contact_id is not null and _at is not null")
    state, marks, finished = f"{out}/open", f"{out}/watermark", f"{out}/finished"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        session, number = batch.sparkSession, int(batch_id)
        previous = latest_version(session, marks, below=number)
        mark = None
        if previous is not None:
            mark = read_version(session, marks, previous).first()["mark"]
            batch = batch.where(F.col("_at") >= mark).unionByName(read_version(session, state, previous))
        rows = _in_sessions(batch.distinct(), gap_days).cache()
        newest = rows.agg(F.max("_at")).first()[0]
        mark = max((m for m in (mark, None if newest is None else newest - lateness_days * DAY) if m is not None), default=None)
        over = C.written_seconds("ended_at") < F.lit(mark) - gap_days * DAY
        done = _sessions(rows.where(over)).withColumn("batch_id", F.lit(number))
        done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(finished)
        write_version(rows.where(~over).drop("started_at", "ended_at"), state, number)
        # Written last: a version counts only once its state is complete.
        write_version(session.createDataFrame([(mark,)], "mark bigint"), marks, number)
        rows.unpersist()

    run_available(timed.writeStream.foreachBatch(add_batch), checkpoint, stop_after_batches)
    version = latest_version(spark, marks)
    kept = read_version(spark, state, version) if version is not None else spark.createDataFrame([], OPEN_SCHEMA)
    current = _sessions(_in_sessions(kept, gap_days))
    if path_exists(spark, finished):
        current = current.unionByName(spark.read.schema(SESSION_SCHEMA).parquet(finished).select(*current.columns))
    return current


def silent_account_stream(spark: SparkSession, source: str, out: str, checkpoint: str, days: int = 180,
                          max_files_per_trigger: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """One alert per account and silence: ``days`` days after the last delivery before it.

    The clock is the newest delivery day of the whole feed, whose files hold whole days
    in order. Each account keeps only its last day and a timer, which raises the alert
    without any further row of the account. Repeated deliveries of a day are removed
    before, across tasks, so a busy account sends one row a day to its state.
    """
    prefer_rocksdb_state(spark)
    feed = stream_feed(spark, source, "operation_deliveries", max_files_per_trigger)
    deliveries = (
        # Rows without an account move the clock too.
        feed.select(F.when(C.is_present("account_code"), F.col("account_code")).alias("account_id"), F.unix_date("delivered_on").alias("day"))
        .withColumn("at", F.timestamp_seconds(F.col("day") * DAY)).withWatermark("at", "1 day").dropDuplicates(["account_id", "at"])
    )

    def alert(account: str, last: int) -> pd.DataFrame:
        on = date(1970, 1, 1) + timedelta(days=last)
        return pd.DataFrame({"account_id": [account], "last_delivered_on": [on], "alert_on": [on + timedelta(days=days)]})

    def watch(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            (last,) = state.get
            state.remove()
            yield alert(key[0], last)
            return
        active = {int(day) for rows in chunks for day in rows["day"]}
        if key[0] is None:
            return
        active = sorted(active | set(state.get if state.exists else ()))
        for day, following in pairwise(active):
            if following - day > days:
                yield alert(key[0], day)
        state.update((active[-1],))
        # The watermark stays a day behind the clock, and must have passed the timer.
        state.setTimeoutTimestamp((active[-1] + days - 1) * DAY * 1000 - 1)

    alerts = deliveries.groupBy("account_id").applyInPandasWithState(watch, ALERT_SCHEMA, "last int", "append", GroupStateTimeout.EventTimeTimeout)
    run_available(alerts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, stop_after_batches)
    return spark.read.schema(ALERT_SCHEMA).parquet(out)
