"""Sessions and silences from streams that are cut, stopped and restarted, against plain Python."""

import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlake.sources.feeds import read_feed
from ledgerlake.streaming import activity

from .test_streams import _out, split_feed


def time_of(text):
    try:
        found = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
        return found if str(found) == text else None
    except ValueError:
        return None


def plain_sessions(rows):
    times = defaultdict(list)
    for contact, _, at in {tuple(r) for r in rows if r[0] is not None and time_of(r[2])}:
        times[contact].append(time_of(at))
    out = []
    for contact, all_times in times.items():
        session = []
        for at in sorted(all_times):
            if session and at - session[-1] > timedelta(days=30):
                out.append((contact, str(session[0]), str(session[-1]), len(session)))
                session = []
            session.append(at)
        out.append((contact, str(session[0]), str(session[-1]), len(session)))
    return sorted(out)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, sf0001, odd):
    return sf0001 if request.param == "sf0.001" else odd


def test_sessions_do_not_depend_on_cuts_and_restarts(spark, root):
    # The odd rows are in no order, so only one file holds none that is too late.
    arrivals = split_feed(root, "interactions", 1 if root.endswith("odd") else 5)
    out, checkpoint = _out("sessions")
    activity.contact_session_stream(spark, arrivals, out, checkpoint, max_files_per_trigger=1, stop_after_batches=2)
    found = activity.contact_session_stream(spark, arrivals, out, checkpoint, max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == plain_sessions(read_feed(spark, root, "interactions").collect())
    again = activity.contact_session_stream(spark, arrivals, out, checkpoint)
    assert again.count() == found.count()


def test_late_interactions_join_sessions_and_old_ones_are_given_up(spark):
    # Made-up interactions, one file per micro-batch.
    batches = [
        [(1, "a", "2020-01-01 10:00:00"), (1, "a", "2020-02-20 10:00:00"), (2, "a", "2020-01-01 10:00:00")],
        [(1, "b", "2020-01-31 10:00:00"), (1, "b", "2020-01-31 10:00:00"), (1, "x", "2020-02-30 10:00:00"), (None, "a", "2020-01-01 10:00:00")],
        [(3, "a", "2021-06-01 00:00:00")],
        [(2, "late", "2020-01-02 10:00:00"), (3, "a", "2021-05-02 00:00:00")],
    ]
    source = write_batches([dict(zip(("contact_id", "activity_type", "activity_at"), zip(*b))) for b in batches], "interactions")
    out, checkpoint = _out("sessions")
    found = activity.contact_session_stream(spark, source, out, checkpoint, max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == [
        (1, "2020-01-01 10:00:00", "2020-02-20 10:00:00", 3), (2, "2020-01-01 10:00:00", "2020-01-01 10:00:00", 1),
        (3, "2021-05-02 00:00:00", "2021-06-01 00:00:00", 2),
    ]


def write_batches(batches, name):
    folder = tempfile.mkdtemp(prefix="ledgerlake-arrivals-")
    for k, columns in enumerate(batches):
        path = f"{folder}/{name}-{k:03}.parquet"
        pq.write_table(pa.table(columns), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    return folder


def plain_silences(rows, days=180):
    newest = max(r["delivered_on"] for r in rows)
    active = defaultdict(set)
    for r in rows:
        if r["account_code"] not in (None, "NULL"):
            active[r["account_code"]].add(r["delivered_on"])
    out = []
    for account, found in active.items():
        found = sorted(found)
        for day, following in zip(found, [*found[1:], None]):
            due = day + timedelta(days=days)
            if due <= newest and (following is None or following > due):
                out.append((account, day, due))
    return sorted(out)


@pytest.mark.parametrize("files", [1, 6])
def test_silences_do_not_depend_on_cuts_and_restarts(spark, root, files):
    table = pq.read_table(f"{root}/operation_deliveries.parquet").sort_by("delivered_on")
    days = table["delivered_on"].to_pylist()
    cuts = sorted({0, len(days), *(days.index(days[k * len(days) // files]) for k in range(1, files))})
    source = write_batches([{c: part[c] for c in part.column_names} for a, b in zip(cuts, cuts[1:]) for part in [table.slice(a, b - a)]], "operation_deliveries")
    out, checkpoint = _out("silences")
    if files > 1:
        activity.silent_account_stream(spark, source, out, checkpoint, max_files_per_trigger=1, stop_after_batches=2)
    found = activity.silent_account_stream(spark, source, out, checkpoint, max_files_per_trigger=1)
    want = plain_silences(table.to_pylist())
    assert sorted(map(tuple, found.collect())) == want
    assert max(Counter(account for account, *_ in want).values()) > 1 or root.endswith("odd")
    again = activity.silent_account_stream(spark, source, out, checkpoint)
    assert again.count() == len(want)
