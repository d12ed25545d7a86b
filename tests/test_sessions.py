"""The session table does not depend on how its events arrive. All events are made up."""

import datetime as dt
import random

import pytest

from blendline.session import run_folder
from blendline.sources.tables import TABLE_SCHEMAS
from blendline.streaming.sessions import SessionTable, run_session_stream


def event(number, session, minute, name="page_view", user=None, value=None, page="/"):
    at = dt.datetime(2025, 3, 1, 23, 30) + dt.timedelta(minutes=minute)
    return (number, "p", user, session, at, at, name, value,
            {"page_location": page} if page else {}, "MOBILE", "DE", f"channel {number}", None)


def land(spark, path, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["web_events"]).coalesce(1).write.mode(
        "append").parquet(path)


def test_late_and_repeated_events_revise_a_session(spark):
    work = run_folder(spark, "test-sessions")
    table = SessionTable(spark, f"{work}/table")
    assert table.read().count() == 0
    first = [event(5, "s", 10, page="/b"), event(6, "s", 40, "purchase", 7, 3.0, page=None)]
    late = [event(2, "s", 0, page=None), event(5, "s", 10, page="/b"), event(9, "s", 40, "Purchase", 8, 5.0),
            event(3, "t", 0, "sign_up")]
    for rows in (first, late, first):
        land(spark, f"{work}/events", rows)
        run_session_stream(spark, f"{work}/events", f"{work}/checkpoint", table)
    start = dt.datetime(2025, 3, 1, 23, 30)
    expected = {("p", "s", 7, start, start + dt.timedelta(minutes=40), "channel 2", "MOBILE", None,
                 "/", 4, 2, 1, 3.0),
                ("p", "t", None, start, start, "channel 3", "MOBILE", "/", "/", 1, 0, 1, None)}
    assert set(map(tuple, table.read().collect())) == expected
    table.merge()
    assert set(map(tuple, table.read().collect())) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_order_batches_restarts_and_merges_change_nothing(spark, seed):
    rng = random.Random(seed)
    rows = [event(n, f"s{rng.randrange(12)}", rng.randrange(90), rng.choice(["page_view", "purchase"]),
                  rng.choice([None, 1, 2]), float(n), f"/{n}") for n in range(150)]
    results = []
    for files in (1, 4):
        work = run_folder(spark, "test-sessions")
        table = SessionTable(spark, f"{work}/table")
        dealt = rows + rng.sample(rows, 40)
        rng.shuffle(dealt)
        for number in range(files):
            land(spark, f"{work}/events", dealt[number::files])
            if number % 2:
                run_session_stream(spark, f"{work}/events", f"{work}/checkpoint", table, 1)
                table.merge()
        run_session_stream(spark, f"{work}/events", f"{work}/checkpoint", table)
        results.append(sorted(map(tuple, table.read().collect()), key=str))
    assert results[0] == results[1]
    assert sum(row[9] for row in results[0]) == len(rows)


def test_a_batch_repeated_after_a_crash_counts_once(spark):
    table = SessionTable(spark, run_folder(spark, "test-sessions"))
    events = spark.createDataFrame([event(1, "s", 0), event(2, "s", 1)], TABLE_SCHEMAS["web_events"])
    table.add_batch(events, 0)
    table.add_batch(events, 0)
    assert [r.events for r in table.read().collect()] == [2]
