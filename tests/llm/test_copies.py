"""Exact copies against a plain grouping of made-up texts."""

import hashlib
import re
from collections import defaultdict

import pytest

from ledgerlake.llm.copies import directory, exact_copies

SCHEMA = "doc_id long, text string, bucket string, key int, first string"


def plain(rows):
    groups = defaultdict(list)
    for k, (i, text, *_) in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0, k))
    out = []
    for body, members in groups.items():
        first = rows[min(members)[3]][0]
        sha = hashlib.sha256(body.encode()).hexdigest()
        out += [(rows[m[3]][0], first, len(members), sha) for m in members]
    return sorted(out, key=str)


ROWS = [
    (k, text, "x", k, None)
    for k, text in enumerate(
        ["a b", "ab", " a\tb\n", "b a", None, "", " \x0b\x0c\r", "é é", "éé", "\U0001f600 x", "\U0001f600x", "ab" * 50_000, "ab " * 50_000]
        + [f"text {k % 40}" for k in range(300)] + ["the same"] * 400
    )
] + [(5, "ab", "x", 0, None), (5, "ab", "x", 0, None), (None, "ab", "x", 0, None), (None, "only here", "x", 0, None)]


@pytest.mark.parametrize("settings", [{}, {"hash_bits": 3, "capacity": 50}, {"hash_bits": 1, "capacity": 1}])
def test_copies_equal_a_plain_grouping(spark, settings):
    got = exact_copies(spark.createDataFrame(ROWS, SCHEMA), **settings).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == plain(ROWS)
    # One row of each group stays, repeated rows included.
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in got if r.kept})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_directory_doubles_until_buckets_fit(spark):
    # All but one of the hashes begin with seven 0 bits.
    keys = [(k << 48, 10) for k in range(100)] + [(1 << 62, 5000)]
    texts = spark.createDataFrame(keys, "key long, bytes long")
    slots, depth = directory(texts, 200)
    found = {r.slot: r.bucket for r in slots.collect()}
    assert len(found) == 1 << depth
    held = defaultdict(list)
    for key, size in keys:
        held[found[key >> (64 - depth)]].append(size)
    assert all(sum(sizes) - max(sizes) <= 200 for sizes in held.values())
    assert len(set(found.values())) < len(found) // 4
