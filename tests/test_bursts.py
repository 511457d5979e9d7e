"""Votes from bursts of presses against plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from museflow.operators import bursts, validate
from museflow.plans import reports
from museflow.sources.tables import read_table


def votes_of(presses, gap):
    """presses: (kiosk, exhibition, time, value); the votes as a set of rows."""
    by_key = defaultdict(list)
    for kiosk, exhibition, at, value in set(presses):
        by_key[kiosk, exhibition].append((at, value))
    found = set()
    for key, rows in by_key.items():
        burst = []
        for at, value in [*sorted(rows), (None, None)]:
            if burst and (at is None or (at - burst[-1][0]).total_seconds() > gap):
                found.add((*key, burst[0][0], burst[-1][0], len(burst), sum(v for _, v in burst) / len(burst)))
                burst = []
            burst.append((at, value))
    return found


@pytest.mark.parametrize("gap", [10, 700, 9000])
def test_votes_across_hours_and_midnight(spark, gap):
    rng = random.Random(gap)
    start = datetime(2026, 1, 1, 22)
    presses = []
    for kiosk in ("a", "b", None):
        at = start
        for _ in range(400):
            # Steps of exactly the gap still belong; a microsecond more doesn't.
            at += rng.choice([timedelta(seconds=gap), timedelta(seconds=gap, microseconds=1), timedelta(seconds=rng.randint(0, gap))])
            presses.append((kiosk, 1, at, rng.randint(0, 4)))
    rows = [(k, e, t.replace(tzinfo=timezone.utc), v) for k, e, t, v in presses + presses[:50]] + [("a", 1, None, 3)]
    df = spark.createDataFrame(rows, "msg_key string, exhibition_id int, time_at timestamp, rating_value int")
    found = bursts.votes(df, ["msg_key", "exhibition_id"], gap).collect()
    expected = votes_of(presses, gap)
    assert len(found) == len(expected) > 50 and set(map(tuple, found)) == expected
    assert bursts.votes(df.limit(0), ["msg_key", "exhibition_id"]).count() == 0


def test_visitor_votes_of_the_feed(spark, odd_dir):
    records = read_table(spark, odd_dir, "kiosk_messages")
    kiosks = {r.msg_id: r.msg_key for r in records.select("msg_id", "msg_key").collect()}
    listed = {r.exhibition_id for r in read_table(spark, odd_dir, "exhibitions").collect()}
    values = {r.rating_value for r in read_table(spark, odd_dir, "rating_levels").collect()}
    presses = [(kiosks[r.msg_id], r.site, r["at"], r.val) for r in validate.valid_events(records).collect()
               if r.site in listed and r.val in values]
    for gap in (10, 3600):
        found = reports.visitor_votes(spark, odd_dir, gap).collect()
        expected = votes_of(presses, gap)
        assert len(found) == len(expected) > 10 and set(map(tuple, found)) == expected
