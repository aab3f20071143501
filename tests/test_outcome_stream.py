"""Contacts with the trade that follows, from two streams, against plain Python over the whole tables."""

import os
import shutil
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from ledgerlake.functions import columns as C
from ledgerlake.plans import behaviour as B
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake
from ledgerlake.streaming.outcomes import contact_outcome_stream

from .test_streams import _out, split_feed


def plain_outcomes(lake):
    trades = defaultdict(list)
    facts, bridge = W.fact_transaction(lake.feed("account_operations")), W.bridge_customer_account(lake.feed("party_accounts"))
    for r in B.trade_days(facts, bridge).orderBy("day").collect():
        trades[r.customer_id].append(r.day)
    out = []
    met = W.fact_interaction(lake.feed("interactions"), lake.feed("contacts")).withColumn("day", C.day_number("date_key")).where("day is not null")
    for customer, date_key, code, day in met.collect():
        days = trades[customer]
        at = bisect_right(days, day)
        found = days[at] if at < len(days) and days[at] <= day + 30 else None
        out.append((customer, date_key, code, None if found is None else f"{datetime(1970, 1, 1) + timedelta(days=found):%Y%m%d}"))
    return sorted(out, key=str)


@pytest.mark.parametrize("table, parts", [("sf0.001", (4, 2)), ("sf0.001", (1, 4)), ("odd", (1, 1))])
def test_outcomes_do_not_depend_on_which_stream_is_ahead(spark, sf0001, odd, table, parts):
    root = sf0001 if table == "sf0.001" else odd
    arrivals = split_feed(root, "interactions", parts[0])
    operations = split_feed(root, "account_operations", parts[1])
    for name in os.listdir(operations):
        shutil.copy2(f"{operations}/{name}", arrivals)
    lake = Lake(spark, root)
    contacts, bridge = lake.feed("contacts"), W.bridge_customer_account(lake.feed("party_accounts"))
    out, checkpoint = _out("outcomes")
    if max(parts) > 1:
        contact_outcome_stream(spark, arrivals, contacts, bridge, out, checkpoint, max_files_per_trigger=1, stop_after_batches=2)
    found = contact_outcome_stream(spark, arrivals, contacts, bridge, out, checkpoint, max_files_per_trigger=1)
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == plain_outcomes(lake)
    assert {r[3] is None for r in rows} == {True, False}
