"""Missing offsets, kiosk outages and response times against plain Python over the odd tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from museflow.operators import gaps
from museflow.plans import feed, reports
from museflow.sources.tables import read_table


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return read_table(spark, odd_dir, "kiosk_messages")


@pytest.mark.parametrize("range_length", [7, 1_000_000])
def test_missing_ranges(records, range_length):
    kept = records.where(~F.col("kafka_offset").between(40, 60) & (F.col("kafka_offset") % 11 > 1))
    times = defaultdict(list)
    for r in kept.collect():
        times[r.kafka_partition, r.kafka_offset].append(r.broker_ts)
    expected = set()
    for partition in {p for p, _ in times}:
        offsets = sorted(o for p, o in times if p == partition)
        expected |= {(partition, a + 1, b - 1, b - a - 1, max(times[partition, a]), min(times[partition, b]))
                     for a, b in zip(offsets, offsets[1:]) if b > a + 1}
    found = gaps.missing_ranges(kept, range_length).collect()
    assert len(expected) > 12 and len(found) == len(expected) and set(map(tuple, found)) == expected
    assert gaps.missing_ranges(kept.limit(0)).count() == 0


@pytest.mark.parametrize("hours", [5, 24])
def test_silent_spells(records, hours):
    times, now = defaultdict(set), max(r.broker_ts for r in records.select("broker_ts").collect())
    for r in records.collect():
        if r.msg_key is not None:
            times[r.msg_key].add(r.broker_ts)
    expected = set()
    for kiosk, seen in times.items():
        seen = sorted(seen)
        expected |= {(kiosk, a, b) for a, b in zip(seen, seen[1:]) if (b - a).total_seconds() > 3600 * hours}
        if (now - seen[-1]).total_seconds() > 3600 * hours:
            expected.add((kiosk, seen[-1], None))
    found = gaps.silent_spells(records, hours).collect()
    assert expected and len(found) == len(expected) and {tuple(r)[:3] for r in found} == expected
    assert all(abs(r.silent_hours - ((r.silent_until or now) - r.silent_from).total_seconds() / 3600) < 1e-9 for r in found)


def test_a_gap_of_exactly_the_threshold_is_no_outage(spark):
    rows = spark.sql("""SELECT msg_key, timestamp(t) AS broker_ts FROM VALUES ('a', '2026-01-01 00:00:00'),
        ('a', '2026-01-02 00:00:00'), ('b', '2026-01-01 00:00:00'), ('b', '2026-01-02 00:00:00.000001') AS v(msg_key, t)""")
    assert [r.msg_key for r in gaps.silent_spells(rows).collect()] == ["b"]


def test_response_times(spark, odd_dir):
    urgent = {r.request_id for r in read_table(spark, odd_dir, "request_types").collect() if r.request_value == 1}
    facts = reports.stored_facts(spark, odd_dir).unionByName(feed.feed_facts(spark, odd_dir).select(*reports.FACT_KEY)).collect()
    times = defaultdict(set)
    for r in facts:
        times[r.exhibition_id].add(r.time_at)
    expected = set()
    for r in facts:
        if r.fact_kind == "request" and r.button_id in urgent:
            after = min((t for t in times[r.exhibition_id] if t > r.time_at), default=None)
            expected.add((r.time_at, r.exhibition_id, after, after and (after - r.time_at).total_seconds()))
    found = reports.exhibition_request_response(spark, odd_dir).collect()
    assert len(found) == len(expected) > 10 and set(map(tuple, found)) == expected


def test_presses_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(site):
        seen.add(1)
        return site

    presses = spark.range(20, numPartitions=2).select(
        F.timestamp_seconds(F.col("id") * 1800).alias("time_at"), F.udf(count, "int")(F.col("id").cast("int") % 2).alias("exhibition_id"),
        (F.col("id") < 4).alias("asked"))
    waits = gaps.next_presses(presses).collect()
    assert [r.response_seconds for r in waits] == [3600.0] * 4 and seen.value == 20
