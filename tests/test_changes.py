"""Change log: capture, envelopes and in-order replay against a sequential brute force."""

import datetime as dt
import json
import random
from collections import Counter

import pytest

from starload import schemas
from starload.operators import changes
from starload.sources.tables import read_table

FIELDS = ("DATETIME", "VIDEOTITLE", "EVENTS", "CREATE_TIME")


def brute_force(events):
    state = {}
    for e in sorted(events, key=lambda e: e.log_pos):
        bag = state.setdefault(e.table_name, Counter())

        def key(v):
            return tuple(None if v is None else v[f] for f in FIELDS)

        for r in e.rows:
            if e.event_type == changes.INSERT:
                bag[key(r["values"])] += 1
            elif e.event_type == changes.DELETE and bag[key(r["values"])] > 0:
                bag[key(r["values"])] -= 1
            elif e.event_type == changes.UPDATE and bag[key(r["before_values"])] > 0:
                bag[key(r["before_values"])] -= 1
                bag[key(r["after_values"])] += 1
    return {(t,) + k: n for t, b in state.items() for k, n in b.items() if n > 0}


def replayed(df):
    return {(r.table_name, r.datetime, r.videotitle, r.events, r.create_time): r.copies
            for r in df.collect()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("span", [1 << 40, 500])
def test_replay_matches_sequential_replay(spark, request, data, span):
    log = read_table(spark, request.getfixturevalue(data), "change_events")
    assert replayed(changes.replay(log, chunk_span=span)) == brute_force(log.collect())


def row(title, ts=dt.datetime(2024, 3, 1)):
    # A made-up operational row for the test.
    return {"DATETIME": "2024-03-01T00:00:00.000Z", "VIDEOTITLE": title, "EVENTS": "206",
            "CREATE_TIME": ts}


def event(pos, kind, rows):
    return (pos, dt.datetime(2024, 3, 1), "media", "video_init", kind, rows)


def test_chained_updates_deletes_and_nulls(spark):
    a, b, c = row("a|x|A"), row("b|x|B"), row(None)
    log = spark.createDataFrame([
        event(1, changes.DELETE, [{"values": a}]),                      # nothing to delete
        event(2, changes.INSERT, [{"values": a}, {"values": a}, {"values": c}]),
        event(3, changes.UPDATE, [{"before_values": a, "after_values": b}]),
        event(4, changes.UPDATE, [{"before_values": b, "after_values": c}]),
        event(5, changes.UPDATE, [{"before_values": b, "after_values": a}]),  # b is gone
        event(6, changes.DELETE, [{"values": c}]),
        event(7, changes.INSERT, []),
    ], schemas.CHANGE_EVENTS)
    assert replayed(changes.replay(log, chunk_span=2)) == brute_force(log.collect())


def test_capture_and_envelopes(spark):
    a = row("a|x|A")
    log = spark.createDataFrame([
        event(1, changes.INSERT, [{"values": a}, {"values": None}]),
        event(2, changes.UPDATE, [{"before_values": a, "after_values": a}]),
        event(3, changes.DELETE, [{"values": a}]),
        event(4, "writerowsevent", [{"values": a}]),
    ], schemas.CHANGE_EVENTS)
    captured = [tuple(r) for r in changes.capture_inserts(log).orderBy("row_index").collect()]
    assert [c[:2] for c in captured] == [(1, 0), (1, 1)]
    assert captured[1][4:] == (None, None, None, None)
    env = [json.loads(r.envelope) for r in changes.change_envelopes(log).orderBy("row_index")
           .collect()]
    assert env[0] == {"schema": "media", "table": "video_init", "type": "WriteRowsEvent",
                      "row": {"values": {"DATETIME": "2024-03-01T00:00:00.000Z",
                                         "VIDEOTITLE": "a|x|A", "EVENTS": "206",
                                         "CREATE_TIME": "2024-03-01 00:00:00"}}}
    assert env[1]["row"]["values"] == {"DATETIME": None, "VIDEOTITLE": None, "EVENTS": None,
                                       "CREATE_TIME": None}


def counted_steps(monkeypatch):
    labels, store = [], changes.materialize
    monkeypatch.setattr(changes, "materialize",
                        lambda df, label: labels.append(label) or store(df, label))
    return labels


@pytest.mark.parametrize("values", [5_001, 3])
def test_long_chain_of_updates_takes_few_rounds(spark, monkeypatch, values):
    """One row updated 5,000 times, to new values or in turn to the same three."""
    steps = [row(f"a|x|{n % values}") for n in range(5_001)]
    log = spark.createDataFrame([event(1, changes.INSERT, [{"values": steps[0]}])] + [
        event(n + 2, changes.UPDATE, [{"before_values": old, "after_values": new}])
        for n, (old, new) in enumerate(zip(steps, steps[1:]))], schemas.CHANGE_EVENTS)
    labels = counted_steps(monkeypatch)
    assert replayed(changes.replay(log, chunk_span=1_000)) == brute_force(log.collect())
    assert sum(label in ("replay-round", "replay-step") for label in labels) < 20


@pytest.mark.parametrize("seed", range(3))
def test_random_logs_with_copies_and_failing_updates(spark, seed):
    draw = random.Random(seed)
    rows = [row(f"a|x|{n}") for n in range(6)]
    events = []
    for pos in range(1, 160):
        kind = draw.choice([changes.INSERT, changes.DELETE] + [changes.UPDATE] * 4)
        changed = [{"before_values": draw.choice(rows), "after_values": draw.choice(rows)}
                   if kind == changes.UPDATE else {"values": draw.choice(rows)}
                   for _ in range(draw.randrange(3))]
        events.append(event(pos, kind, changed))
    log = spark.createDataFrame(events, schemas.CHANGE_EVENTS)
    assert replayed(changes.replay(log, chunk_span=20)) == brute_force(log.collect())
