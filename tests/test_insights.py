"""Customer master, relationship groups, the load audit, the lapse forecast and the nightly model run."""

from collections import Counter, defaultdict

import pytest

from ledgerlake.jobs import insights as jobs
from ledgerlake.plans import behaviour as B
from ledgerlake.plans import identity as ID
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake


def test_master_repairs_codes_and_settles_conflicts(spark):
    # Made-up customers: one under three spellings of its code, one that nobody names.
    columns = ["customer_code", *ID.PARTY_ATTRIBUTES]
    person = lambda code, year, country: (code, year, country, "F", None, "NULL", " ", "null", )
    parties = spark.createDataFrame(
        [person("000000012", "1970", "FR"), person("12", "1980", "FR"), person("12 ", "1980", "DE"),
         person("12 ", "1980", "DE"), person("NULL", "1", "x"), person("x1", None, " BE ")],
        ", ".join(f"{c} string" for c in columns),
    )
    names = spark.createDataFrame([("12", " B b"), ("12", "A"), ("99", "C")], "customer_code string, full_name string")
    contacts = spark.createDataFrame([(1, "12", "Client"), (2, "0012", "client"), (3, None, "x")], "contact_id long, customer_code string, status string")
    rows = {r.customer_id: r for r in ID.customer_master(contacts, names, parties).collect()}
    assert set(rows) == {"000000012", "x1"}
    first = rows["000000012"]
    # Of the two delivered rows for DE one is a repeat, so FR wins two to one.
    assert (first.full_name, first.status, first.birth_year, first.birth_country) == ("A", "Client", "1980", "FR")
    assert (first.gender, first.marital_status, first.occupation, first.contact_count, first.conflict_count) == ("F", None, None, 2, 4)
    assert (rows["x1"].birth_country, rows["x1"].contact_count, rows["x1"].conflict_count) == ("BE", 0, 0)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


def test_groups_match_a_plain_union_of_links(spark, root):
    lake = Lake(spark, root)
    bridge = {(r.account_id, r.customer_id) for r in W.bridge_customer_account(lake.feed("party_accounts")).collect()}
    parent = {c: c for _, c in bridge}

    def top(c):
        while parent[c] != c:
            c = parent[c]
        return c

    def tie(a, b):
        a, b = sorted((top(a), top(b)))
        parent[b] = a

    first = {}
    for account, customer in bridge:
        tie(customer, first.setdefault(account, customer))
    person = {r.contact_id: r.customer_code for r in lake.feed("contacts").collect() if r.customer_code in parent}
    for r in lake.feed("relations").collect():
        if r.src_contact_id in person and r.dst_contact_id in person:
            tie(person[r.src_contact_id], person[r.dst_contact_id])
    latest = defaultdict(list)
    for r in W.fact_balance(lake.feed("positions")).collect():
        if len(r.date_key) == 8 and r.date_key.isdigit():
            latest[r.account_id].append((r.date_key, r.securities_value, r.cash_value))
    want = {g: [n, 0, None, None] for g, n in Counter(map(top, parent)).items()}
    for account, customer in first.items():
        row = want[top(customer)]
        row[1] += 1
        last = max((v[0] for v in latest[account]), default=None)
        for k in (1, 2):
            values = [v[k] for v in latest[account] if v[0] == last and v[k] is not None]
            if values:
                row[k + 1] = (row[k + 1] or 0) + max(values)
    assert {r[0]: list(r[1:]) for r in jobs.relationship_groups(spark, root).collect()} == want


def test_audit_accounts_for_every_row(spark, root):
    lake = Lake(spark, root)
    rows = jobs.warehouse_load_audit(spark, root).collect()
    feeds = {"fact_transaction": "account_operations", "fact_balance": "positions",
             "fact_interaction": "interactions", "bridge_customer_account": "party_accounts"}
    built = {
        "fact_transaction": W.fact_transaction(lake.feed("account_operations")),
        "fact_balance": W.fact_balance(lake.feed("positions")),
        "fact_interaction": W.fact_interaction(lake.feed("interactions"), lake.feed("contacts")),
        "bridge_customer_account": W.bridge_customer_account(lake.feed("party_accounts")),
    }
    for table, feed in feeds.items():
        counts = {r.reason: r.row_count for r in rows if r.table_name == table}
        assert sum(counts.values()) == lake.feed(feed).count()
        assert counts["loaded"] + counts.get("unreadable", 0) == built[table].count()
    kept = lake.table("load_quarantine").groupBy().sum("copies").first()[0]
    assert kept == sum(r.row_count for r in rows if r.reason != "loaded")


def test_forecast_ranks_lapsed_customers_higher_and_ignores_the_future(spark, sf001):
    lake = Lake(spark, sf001)
    facts, bridge = W.fact_transaction(lake.feed("account_operations")), W.bridge_customer_account(lake.feed("party_accounts"))
    rows = B.lapse_forecast(facts, bridge, 2020).collect()
    past = {r.customer_id: r for r in rows if r.snapshot_year == 2019}
    mean = lambda v: sum(r.lapse_prob for r in past.values() if r.lapsed == v) / sum(r.lapsed == v for r in past.values())
    assert mean(1) > mean(0)
    assert all(r.lapsed is None for r in rows if r.snapshot_year == 2020)
    cut = B.lapse_forecast(facts.filter("date_key < '20200101'"), bridge, 2020).filter("snapshot_year = 2019")
    assert {r.customer_id: r.lapse_prob for r in cut.collect()} == {k: r.lapse_prob for k, r in past.items()}
