"""A tiny hand-made set of feeds exercising the edge cases of the builders.

All names, codes and amounts are made up for the tests. Each row is there for
a reason: repeated bridge rows, two roles on one account, joint holders, the
text NULL beside SQL null, tied and undated valuations, a zero tenure and a
future birth year.
"""

import tempfile

from ledgerlake.sources.feeds import FEED_SCHEMAS, feed_path

N = None

FEEDS = {
    "contacts": [
        (1, "C1", "client", N, N, N, N),
        (2, "C2", "client", N, N, N, N),
        (3, "C3", "prospect", N, N, N, N),
        (4, "C4", "client", N, N, N, N),
        (5, "C5", "client", N, N, N, N),
        (6, "C6", "client", N, N, N, N),
        (7, "NULL", "prospect", N, N, N, N),
    ],
    "party_names": [("C1", "Name 1"), ("C2", "Name 2"), ("C3", "Name 3"), ("C4", "Name 4"),
                    ("C5", "Name 5"), ("C6", "Name 6")],
    "parties": [
        ("C1", "1970", "02", "italie", "mme", "f", "marie", "cadre", "juriste", "75"),
        ("C2", "NULL", "01", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
        ("C3", "1800", "NULL", N, "m", "m", "marie", "cadre", "juriste", "2A"),
        ("C4", "1990", "01", "france", "m", "m", "marie", "cadre", "juriste", "13"),
        ("C5", "1990", "02", "france", "m", "m", "marie", "cadre", "juriste", "13"),
        ("C6", "2025", "03", "france", "mme", "f", "marie", "cadre", "juriste", "69"),
    ],
    "party_accounts": [
        ("A1", "C1", "holder"), ("A1", "C1", "holder"), ("A2", "C1", "joint"), ("A2", "C2", "holder"),
        ("A3", "C3", "holder"), ("A3", "C3", "proxy"), ("A4", "C4", "holder"), ("A5", "C5", "holder"),
        ("A6", "C6", "holder"), ("NULL", "C6", "holder"),
    ],
    "accounts": [
        ("A1", "P1", "Savings", "1"), ("A2", "NULL", "NULL", "0"), ("A3", "P1", "Savings", "1"),
        ("A4", "XNULLX", "Other", "1"), ("A5", N, "Other", "1"), ("A6", "P1", "Savings", "0"),
    ],
    "account_history": [
        ("201501", "A1", "P1", "1", "0", "1", "open"),
        ("201502", "A1", "P1", "1", "0", "1", "open"),
        ("201912", "A2", "NULL", "0", N, N, "NULL"),
        ("201901", "A3", "P1", "1", "1", "1", "open"),
        ("201801", "A4", "XNULLX", "1", "0", "0", "open"),
        ("202001", "A5", N, "1", "0", "0", "open"),
        ("201701", "A6", "P1", "0", "0", "0", "closed"),
    ],
    "positions": [
        ("A1", "2019-01-31 00:00:00", "1", "1"),
        ("A1", "2019-12-31 00:00:00", "5000", "250.5"),
        ("A2", "2019-12-31 00:00:00", "0", "-99.5"),
        ("A3", "2019-12-31 00:00:00", "10", "20"),
        ("A3", "2020-01-31 00:00:00", N, "999"),
        ("A4", "2019-12-31 00:00:00", "1", "1"),
        ("A5", "2020-01-31 00:00:00", "1", "1"),
        ("A6", "2019-12-31 00:00:00", "60", "NULL"),
        ("A6", "2019-12-31 12:00:00", "40", "5"),
    ],
    "account_operations": [
        ("A1", "BUY", "Buy", "I1", "1", "10", "2019-03-01 00:00:00"),
        ("A1", "BUY", "Buy", "I1", "1", "10", "2019-03-01 00:00:00"),
        ("A1", "BUY", "Buy", "I2", "1", "10", "NULL"),
        ("A2", "FEE", "NULL", "NULL", "NULL", N, "2019-12-02 00:00:00"),
        ("A2", "BUY", "Buy", N, "1", "10", "2019-12-03 00:00:00"),
        ("A3", "BUY", "Buy", "I1", "2", "20", "2019-04-01 00:00:00"),
        ("A3", "BUY", "Buy", "I2", "2", "20", "2019-04-02 00:00:00"),
        ("A3", "NULL", "Buy", "I2", "3", "30", "2019-04-03 00:00:00"),
        ("A4", "BUY", "Buy", "I1", "1", "10", "2019-05-01 00:00:00"),
        ("A5", "BUY", "Buy", "I1", "1", "10", "2020-01-05 00:00:00"),
        ("A6", "BUY", "Buy", "I2", "1", "10", "2019-06-01 00:00:00"),
    ],
    "interactions": [
        (1, "Email", "2019-01-05 09:00:00"), (1, "Embassy visit", "2019-01-06 09:00:00"),
        (2, "Phone", "NULL"), (3, "Phone", "2019-01-07 09:00:00"), (3, N, "2019-01-08 09:00:00"),
        (5, "Email", "2020-01-09 09:00:00"), (6, "Email", "2019-01-10 09:00:00"),
        (7, "Email", "2019-01-11 09:00:00"),
    ],
    "instruments": [("I1", "Equity", "Share 1", "Issuer 1", "250"), ("I2", "Bond", "Bond 2", "NULL", "NULL"),
                    ("I3", N, "Fund 3", "Issuer 3", "250")],
    "relations": [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 9), (4, 4), (5, 6), (7, 6)],
    "calendar_days": [],
}


def write_fixture(spark) -> str:
    """Write the feeds as Parquet under a new folder and return it."""
    root = tempfile.mkdtemp(prefix="ledgerlake-fixture-")
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(feed_path(root, name))
    return root
