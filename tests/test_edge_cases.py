"""The hand-made fixture: row counts and the customer record, value by value."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import customers as CU
from ledgerlake.plans import graph as G
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake

from .fixture_feeds import write_fixture


@pytest.fixture(scope="module")
def lake(spark):
    return Lake(spark, write_fixture(spark))


def test_table_sizes(lake):
    f = lake.feed
    assert W.bridge_customer_account(f("party_accounts")).count() == 8
    assert W.fact_transaction(f("account_operations")).count() == 9
    assert W.fact_balance(f("positions")).count() == 8
    assert W.fact_account_month(f("account_history")).count() == 7
    assert W.fact_interaction(f("interactions"), f("contacts")).count() == 6
    assert W.dim_customer(f("contacts"), f("party_names"), f("parties"), as_of_year=2020).count() == 6


def _record(lake):
    feeds = {n: lake.feed(n) for n in ("contacts", "party_names", "parties", "party_accounts", "accounts",
                                       "account_history", "positions", "interactions")}
    return CU.customer_record(**feeds, operations=lake.feed("account_operations"), as_of_year=2020)


def test_customer_record_values(lake):
    rows = {r["customer_id"]: r for r in _record(lake).collect()}
    # C4 has no interaction and C5 has zero tenure, so both are absent.
    assert sorted(rows) == ["C1", "C2", "C3", "C6"]
    expect = {
        # securities, cash, age, interactions, transactions, tenure, products, pledges, monthly, credit, churn
        "C1": ("5000.00", "151.00", 50, 2, 3, 5, 2, 2, 0.0, 1, None),
        "C2": ("0.00", "-99.50", 65, 1, 1, 1, 1, 0, 0.0, 0, 1),
        "C3": ("20.00", "40.00", 65, 1, 6, 1, 2, 2, 1.0, None, 0),
        "C6": ("100.00", "5.00", 5, 1, 1, 3, 1, 0, 0.0, None, None),
    }
    for cid, (sec, cash, age, inter, tx, ten, prod, pledge, monthly, credit, churn) in expect.items():
        r = rows[cid]
        assert r["securities_balance"] == Decimal(sec), cid
        assert r["cash_balance"] == Decimal(cash), cid
        assert (r["age"], r["interaction_count"], r["transaction_count"]) == (age, inter, tx), cid
        assert (r["tenure_years"], r["product_count"], r["pledge_months"]) == (ten, prod, pledge), cid
        assert r["monthly_transactions"] == monthly, cid
        assert (r["credit_label"], r["churn_label"]) == (credit, churn), cid
    c2 = rows["C2"]
    assert (c2["birth_country"], c2["birth_year"], c2["title"], c2["department"]) == ("france", "1980", "autre", "autre")


def test_pagerank_matches_known_ranks(lake):
    vertices = G.contact_graph_vertices(lake.feed("contacts"), lake.feed("relations"))
    ranks = G.contact_pagerank(vertices, G.contact_graph_edges(lake.feed("relations")))
    got = {r["contact_id"]: r["rank"] for r in ranks.collect()}
    want = {1: 0.919242, 2: 0.868237, 3: 1.345523, 4: 2.314857, 5: 0.347425, 6: 0.938049,
            7: 0.347425, 9: 0.919242}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-5), k
    assert sum(got.values()) == pytest.approx(len(got))


def test_dim_instrument_appends_unknown_member(lake):
    dim = W.dim_instrument(lake.feed("instruments"))
    rows = {r["instrument_id"]: r for r in dim.collect()}
    assert set(rows) == {"I1", "I2", "UNCONNU"}  # I3 has a null category and drops
    assert (rows["I2"]["issuer"], rows["I2"]["issue_country"]) == ("Autre", "001")
    assert dim.filter(F.col("instrument_id") == "UNCONNU").count() == 1
