"""Files that arrive late and rows without a day: nothing may be lost. All rows are made up for the tests."""

import os
import tempfile

import pandas as pd

from ledgerlake.jobs import loads as jobs
from ledgerlake.operators.snapshots import latest_snapshot
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.feeds import read_feed
from ledgerlake.sources.lake import Lake
from ledgerlake.streaming import flows

from .oracle import rows_of

YEAR = 365 * 86_400


def operations(*days):
    rows = [{"account_code": f"a{k}", "operation_code": "ACHC", "operation_name": "x", "instrument_code": "i",
             "quantity": "1", "gross_amount": "2.50", "effective_at": day} for k, day in enumerate(days)]
    return pd.DataFrame(rows).astype("string")


def test_stream_loads_a_file_stamped_a_year_earlier(spark):
    root, out = tempfile.mkdtemp(prefix="ledgerlake-old-"), tempfile.mkdtemp(prefix="ledgerlake-old-out-")
    for part, age in ((1, 0), (2, YEAR)):
        path = f"{root}/account_operations-{part}.parquet"
        operations("2020-01-01 00:00:00", "2020-02-01 00:00:00").to_parquet(path)
        os.utime(path, (1_700_000_000 - age,) * 2)
        facts = flows.fact_transaction_stream(spark, root, f"{out}/table", f"{out}/_checkpoint")
        assert facts.count() == 2 * part


def test_streams_over_an_empty_folder_give_empty_tables(spark):
    root, out = tempfile.mkdtemp(prefix="ledgerlake-none-"), tempfile.mkdtemp(prefix="ledgerlake-none-out-")
    assert flows.latest_balance_stream(spark, root, f"{out}/table", f"{out}/_checkpoint").count() == 0


def test_monthly_load_keeps_blank_and_early_days(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-months-")
    operations("2020-01-01 00:00:00", "0001-01-01 00:00:00", None, "NULL", "").to_parquet(f"{root}/account_operations.parquet")
    facts = W.fact_transaction(read_feed(spark, root, "account_operations"))
    loaded = jobs.incremental_operation_load(spark, root)
    assert rows_of(loaded.drop("month")) == rows_of(facts)
    assert "000101" in {r["month"] for r in loaded.collect()}


def test_all_undated_valuations_count_without_a_dated_one(spark):
    rows = [("a", "", 1), ("a", "00000000x", 2), ("a", None, 3), ("b", "", 4), ("b", "20200101", 5)]
    df = spark.createDataFrame(rows, "account_id string, date_key string, v int")
    assert sorted(r.v for r in latest_snapshot(df, "account_id", "date_key").collect()) == [1, 2, 3, 5]


def test_output_folder_depends_on_the_root_alone(spark, monkeypatch):
    folders = set()
    for directory in (tempfile.mkdtemp(), tempfile.mkdtemp()):
        monkeypatch.chdir(directory)
        folders.add(Lake(spark, "hdfs:///bank/landing").output)
    assert len(folders) == 1
