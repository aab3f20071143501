"""Streams over feeds that arrive as several files, stopped part-way and restarted."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import customers as CU
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.feeds import read_feed
from ledgerlake.streaming import flows

from .oracle import rows_of


def split_feed(src_root: str, name: str, parts: int, reverse: bool = False) -> str:
    """Copy a feed into ``parts`` files (arrival order = file order) under a new folder."""
    root = tempfile.mkdtemp(prefix="ledgerlake-arrivals-")
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    for i, chunk in enumerate(chunks):
        path = os.path.join(root, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def _out(prefix):
    base = tempfile.mkdtemp(prefix=f"ledgerlake-{prefix}-")
    return f"{base}/table", f"{base}/_checkpoint"


def test_fact_stream_restarts_without_loss_or_duplicates(spark, sf0001):
    arrivals = split_feed(sf0001, "account_operations", 4)
    out, ck = _out("facts")
    partial = flows.fact_transaction_stream(spark, arrivals, out, ck, max_files_per_trigger=1, stop_after_batches=2)
    assert partial.count() < W.fact_transaction(read_feed(spark, sf0001, "account_operations")).count()
    final = flows.fact_transaction_stream(spark, arrivals, out, ck, max_files_per_trigger=1)
    expect = W.fact_transaction(read_feed(spark, sf0001, "account_operations"))
    assert rows_of(final) == rows_of(expect)


def test_count_stream_restarts_exactly(spark, sf0001):
    arrivals = split_feed(sf0001, "account_operations", 4)
    out, ck = _out("counts")
    bridge = W.bridge_customer_account(read_feed(spark, sf0001, "party_accounts"))
    flows.customer_transaction_count_stream(spark, arrivals, bridge, out, ck, 1, stop_after_batches=2)
    final = flows.customer_transaction_count_stream(spark, arrivals, bridge, out, ck, 1)
    expect = CU.customer_transactions(bridge, W.fact_transaction(read_feed(spark, sf0001, "account_operations")))
    assert rows_of(final) == rows_of(expect)


@pytest.mark.parametrize("reverse", [False, True])
def test_latest_balance_stream_ignores_older_late_rows(spark, sf0001, reverse):
    arrivals = split_feed(sf0001, "positions", 5, reverse=reverse)
    out, ck = _out("balances")
    flows.latest_balance_stream(spark, arrivals, out, ck, 1, stop_after_batches=2)
    final = flows.latest_balance_stream(spark, arrivals, out, ck, 1)
    expect = CU.latest_balances(W.fact_balance(read_feed(spark, sf0001, "positions")))
    assert rows_of(final) == rows_of(expect.select(*final.columns))


def test_daily_interactions_count_late_events(spark, sf0001):
    arrivals = split_feed(sf0001, "interactions", 3, reverse=True)
    out, ck = _out("daily")
    contacts = read_feed(spark, sf0001, "contacts")
    flows.daily_interaction_stream(spark, arrivals, contacts, out, ck, 1, stop_after_batches=1)
    final = flows.daily_interaction_stream(spark, arrivals, contacts, out, ck, 1)
    facts = W.fact_interaction(read_feed(spark, sf0001, "interactions"), contacts)
    expect = facts.groupBy("activity_code", "date_key").count()
    assert rows_of(final) == rows_of(expect)


def test_dedup_stream_keeps_each_distinct_row_once(spark, sf0001):
    arrivals = split_feed(sf0001, "interactions", 3)
    out, ck = _out("dedup")
    flows.interaction_dedup_stream(spark, arrivals, out, ck, 1, stop_after_batches=1)
    final = flows.interaction_dedup_stream(spark, arrivals, out, ck, 1)
    assert rows_of(final) == rows_of(read_feed(spark, sf0001, "interactions").distinct())


def test_late_operations_are_quarantined(spark, sf0001):
    arrivals = split_feed(sf0001, "account_operations", 4, reverse=True)
    out, ck = _out("late")
    routed = flows.late_operation_stream(spark, arrivals, out, ck, lateness_days=30, max_files_per_trigger=1)
    facts = W.fact_transaction(read_feed(spark, sf0001, "account_operations"))
    assert routed.count() == facts.count()
    # Newest files arrive first, so the older months that follow are late.
    assert routed.filter("destination = 'quarantine'").count() > 0
    assert routed.filter("destination = 'fact'").count() > 0
