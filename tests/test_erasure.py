"""Former customers removed from the published tables, and pairs of instruments dealt over tasks."""

import tempfile

import pytest

from ledgerlake.plans import behaviour as B
from ledgerlake.plans import erasure as E


def test_former_customers_need_every_contact_to_say_so(spark):
    # Made-up contacts.
    contacts = spark.createDataFrame(
        [("a", "Ancien client"), ("a", "Ancien client"), ("b", "Ancien client"), ("b", None), ("c", "ancien client"),
         (None, "Ancien client"), ("NULL", "Ancien client"), ("A", "Ancien client")],
        "customer_code string, status string",
    )
    assert {r.customer_id for r in E.former_customers(contacts).collect()} == {"a", "A"}


def test_pairs_are_the_same_when_a_customer_is_dealt_over_tasks(spark, monkeypatch):
    # Made-up trades: customer k trades the instruments 0 to k, on two accounts and repeatedly.
    trades = [(f"acc{k}-{i % 2}", f"i{i:02}") for k in range(12) for i in range(k + 1)] * 2 + [("acc1-0", "UNCONNU")]
    facts = spark.createDataFrame(trades, "account_id string, instrument_id string")
    bridge = spark.createDataFrame(
        [(f"acc{k}-{h}", f"c{k}", role) for k in range(12) for h in (0, 1) for role in "xy"], "account_id string, customer_id string, role string"
    )
    expected = {(f"i{a:02}", f"i{b:02}", 12 - a, 12 - b, 12 - b, 12 / (12 - a)) for b in range(8) for a in range(b)}
    for dealt in (1000, 3):
        monkeypatch.setattr(B, "DEALT_INSTRUMENTS", dealt)
        found = [tuple(r) for r in B.instruments_traded_together(facts, bridge, least=5).collect()]
        assert len(found) == len(expected) and {(*r[:5], round(r[5], 9)) for r in found} == {(*r[:5], round(r[5], 9)) for r in expected}
