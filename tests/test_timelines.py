"""Running values, as-of joins and open intervals against brute force, on rows made up
for the tests: crowded moments, equal times, one popular group, buckets of all sizes."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from inkshard.operators.timelines import as_of, open_at

START = datetime(2026, 1, 1)


def moment(rnd) -> datetime:
    return START + timedelta(seconds=rnd.randint(-60, 60))


@pytest.mark.parametrize("width", [7_000_000, 10**12])
def test_as_of(spark, width):
    rnd = random.Random(width)
    group = lambda: rnd.choice(["a", "a", "a", "b", None])
    facts = [(i, group(), moment(rnd)) for i in range(150)] + [(999, "c", START)]
    events = [(i, group(), moment(rnd), rnd.choice([None, 1, 2])) for i in range(60)]
    expected = []
    for i, g, at in facts:
        known = [(since, e, label) for e, other, since, label in events if other == g and since <= at]
        expected.append((i, g, at, max(known, key=lambda x: x[:2]) if known else None))
    found = as_of(spark.createDataFrame(facts, "id long, grp string, at timestamp"),
                  spark.createDataFrame(events, "event_id long, grp string, since timestamp, label int"), ["grp"], "at", "since", "event_id", width)
    assert sorted((r.id, r.grp, r.at, r.event and tuple(r.event)) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("width", [7_000_000, 10**12])
def test_open_intervals(spark, width):
    rnd = random.Random(width)
    group = lambda: rnd.choice(["a", "a", "a", "b", "c"])
    spans = [(group(), moment(rnd), moment(rnd)) for _ in range(80)]
    spans += spans[:9]
    moments = [(i, group(), moment(rnd)) for i in range(150)] + [(999, "nothing", START)]
    expected = []
    for i, g, at in moments:
        held = [begin for other, begin, end in spans if other == g and begin <= at < end]
        expected.append((i, g, at, len(held), min(held, default=None)))
    found = open_at(spark.createDataFrame(spans, "grp string, begin timestamp, end timestamp"),
                    spark.createDataFrame(moments, "id long, grp string, at timestamp"), "grp", "begin", "end", "at", width)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
