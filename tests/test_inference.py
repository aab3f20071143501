"""Inferred column types against plain Python."""

import re
from datetime import datetime

import pytest

from ledgerlake.jobs.loads import infer_feed_types
from ledgerlake.plans.inference import infer_types
from ledgerlake.sources.feeds import read_feed


def is_time(text):
    try:
        return str(datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) == text
    except ValueError:
        return False


FORMS = {
    "bigint": lambda t: re.fullmatch(r"-?(0|[1-9][0-9]*)", t) is not None and -(2**63) <= int(t) < 2**63,
    "decimal": lambda t: re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", t) is not None,
    "timestamp": is_time,
}


def plain(values):
    present = [v for v in values if v not in (None, "NULL")]
    nulls = values.count(None)
    for kind, fits in FORMS.items():
        fitting = sum(map(fits, present))
        if present and fitting * 100 >= 99 * len(present):
            return kind, len(present), nulls, len(values) - len(present) - nulls, len(present) - fitting
    return "string", len(present), nulls, len(values) - len(present) - nulls, 0


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_types_match_plain_inference(spark, sf0001, odd, table):
    root = sf0001 if table == "sf0.001" else odd
    found = infer_feed_types(spark, root).collect()
    assert len({r.table_name for r in found}) == 12
    for name in {r.table_name for r in found}:
        rows = read_feed(spark, root, name).toPandas().astype(object)
        rows = rows.where(rows.notna(), None)
        assert {r.column_name: tuple(r[2:]) for r in found if r.table_name == name} == {
            c: plain(rows[c].tolist()) for c in {r.column_name for r in found if r.table_name == name}
        }


def test_types_of_made_up_columns(spark):
    columns = {
        "code": ["007", "12"], "big": ["9223372036854775808", "1"], "whole": ["-5", "0"], "none": [None, "NULL"],
        "price": ["1.50", "-2"], "comma": ["1,5", "2"], "at": ["2020-02-29 00:00:00", None], "no_day": ["2021-02-29 00:00:00", "2020-01-01"],
    }
    rows = list(zip(*columns.values()))
    found = infer_types(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), "made up").collect()
    assert {r.column_name: tuple(r[2:]) for r in found} == {c: plain(v) for c, v in columns.items()}
    assert [r.inferred_type for r in found] == ["string", "decimal", "bigint", "string", "decimal", "string", "timestamp", "string"]
