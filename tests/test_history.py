"""Sales matched with purchases, values carried forward, covering periods and table changes, against plain Python."""

import random
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import history as jobs
from ledgerlake.operators.carry import carry_forward
from ledgerlake.operators.intervals import join_covering
from ledgerlake.operators import skew
from ledgerlake.plans import history as H
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.lake import Lake

from .oracle import rows_of


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


def day_of(key):
    try:
        return datetime.strptime(key, "%Y%m%d") if len(key) == 8 and key.isdigit() else None
    except ValueError:
        return None


def plain_gains(facts):
    """Every sale takes from the oldest open lots, one lot after the other."""
    daily = defaultdict(lambda: {True: [Decimal(0), Decimal(0)], False: [Decimal(0), Decimal(0)]})
    for r in facts:
        if r.instrument_id == "UNCONNU" or r.operation_code not in H.PURCHASES + H.SALES or r.quantity is None or not day_of(r.date_key):
            continue
        shares = Decimal(repr(r.quantity)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        if shares > 0:
            total = daily[r.account_id, r.instrument_id, r.date_key][r.operation_code in H.SALES]
            total[0] += shares
            total[1] = None if total[1] is None or r.gross_amount is None else total[1] + r.gross_amount
    lots, out = defaultdict(list), {}
    for (account, instrument, day), total in sorted(daily.items()):
        bought, sold = total[False], total[True]
        if bought[0]:
            lots[account, instrument].append([day, bought[0], *bought])
        left = sold[0]
        for lot in lots[account, instrument]:
            if taken := min(left, lot[1]):
                lot[1] -= taken
                left -= taken
                gain = None if None in (sold[1], lot[3]) else float(taken * sold[1] / sold[0] + taken * lot[3] / lot[2])
                out[account, instrument, day, lot[0]] = (taken, (day_of(day) - day_of(lot[0])).days, gain)
        if left:
            out[account, instrument, day, None] = (left, None, None)
    return out


def assert_gains(found, facts):
    want = plain_gains(facts)
    got = {tuple(r[:4]): tuple(r[4:]) for r in found}
    assert len(got) == len(found) and got.keys() == want.keys()
    for key, (shares, days, gain) in want.items():
        assert got[key][:2] == (shares, days)
        assert got[key][2] == (None if gain is None else pytest.approx(gain, abs=1e-6))


def test_gains_match_plain_matching(spark, root):
    found = jobs.realised_gains(spark, root).collect()
    assert_gains(found, W.fact_transaction(Lake(spark, root).feed("account_operations")).collect())
    assert any(r.bought_on for r in found) and any(r.bought_on is None for r in found)


def test_gains_of_made_up_trades(spark):
    draw = random.Random(3)
    rows = [
        ("A", draw.choice(["ACHC", "VTEC", "SOUS", "RACH", "DIVD"]), f"2020{draw.randrange(1, 4):02}{draw.randrange(1, 29):02}", draw.choice("XY"),
         draw.choice([0.0, 0.0004, 0.0005, 1.5, 2.0, 7.0, -3.0]), draw.choice([Decimal("-10.50"), Decimal("99.10"), Decimal("3.00")]))
        for _ in range(300)
    ] + [("B", "VTEC", "20200101", "X", 5.0, None), ("B", "ACHC", "20200102", "X", 5.0, None), ("B", "VTEC", "20200103", "X", 5.0, Decimal("1.00"))]
    facts = spark.createDataFrame(rows, "account_id string, operation_code string, date_key string, instrument_id string, quantity double, gross_amount decimal(18,2)")
    assert_gains(H.realised_gains(facts).collect(), facts.collect())


def test_values_are_carried_across_partitions(spark):
    # Made-up rows: key 1 alone fills most partitions, and has long stretches without a value.
    draw = random.Random(5)
    rows = [(1 if k % 10 else k // 10 % 5, k, draw.randrange(100) if draw.random() < 0.02 else None) for k in range(3000)]
    got = carry_forward(spark.createDataFrame(rows, "key int, at int, value int"), "key", ["at"], "value", "latest").collect()
    latest, want = {}, []
    for key, at, value in rows:
        want.append((key, at, value, latest.get(key)))
        latest[key] = latest.get(key) if value is None else value
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_covering_periods(spark):
    points = spark.createDataFrame([("a", k) for k in range(-5, 60)] + [("b", 3), ("c", 1)], "key string, at int")
    periods = [("a", 0, 7, "x"), ("a", 7, 8, "y"), ("a", 5, 30, "z"), ("a", 40, None, "open"), ("a", 9, 9, "empty"), ("b", 4, None, "later")]
    table = spark.createDataFrame(periods, "key string, start int, end int, name string")
    got = join_covering(points, table, "key", "at", "start", "end", width=10).select("key", "at", "name").collect()
    want = [(k, at, n) for k, s, e, n in periods for key, at in map(tuple, points.collect()) if k == key and s <= at and (e is None or at < e)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert join_covering(points.limit(0), table, "key", "at", "start", "end", width=10).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_busy_keys_join_like_others(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "BROADCAST_GROUPS", 3)
    monkeypatch.setattr(skew, "BUSY_PART", 4)
    rows = spark.createDataFrame([(k % 7 if k < 100 else 3, k) for k in range(300)], "key int, value int")
    groups = rows.where("key < 6").groupBy("key").agg(F.count("*").alias("n"), F.max("value").alias("most"))
    got = skew.join_groups(rows, groups, ["key"], "n", how)
    assert rows_of(got) == rows_of(rows.join(groups, "key", how))
