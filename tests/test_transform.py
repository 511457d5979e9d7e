"""Facts from events: lookups, routing, de-duplication, accounting and grades."""

from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

import feed_oracle
from helpers import  records
from museflow.operators import transform
from museflow.plans import feed, reports


NOON = datetime(2023, 6, 9, 12)
LATER = datetime(2023, 6, 9, 12, 0, 0, 1)  # a microsecond apart is another press


@pytest.fixture(scope="module")
def unit_dims(spark):
    """Lookups whose ids run against their values, so an id taken for a value shows; site 1 is missing."""
    exhibitions = spark.createDataFrame([(5, "Tides"), (0, "Owls"), (3, "Looms")], "exhibition_id int, exhibition_name string")
    ratings = spark.createDataFrame(
        [(4 - v, v, f"{v} of 4") for v in range(5) if v != 2], "rating_id int, rating_value int, description string")
    requests = spark.createDataFrame([(0, 1, "now"), (1, 0, "soon")], "request_id int, request_value int, description string")
    return exhibitions, ratings, requests


def events(spark, rows):
    return spark.createDataFrame(rows, "msg_id bigint, at timestamp, site int, val int, type int")


def presses(spark):
    """One press for each way to become a fact or not to."""
    return events(spark, [
        (1, NOON, 5, 0, None), (2, NOON, 5, 0, None), (2, NOON, 5, 0, None),  # delivered again, and landed twice
        (3, LATER, 5, 0, None), (4, NOON, 3, 0, None),  # another time, another exhibition
        (5, NOON, 1, 0, None), (6, NOON, 5, 2, None),  # no such exhibition, no such rating level
        (7, NOON, 5, -1, 1), (8, NOON, 5, -1, 0), (9, NOON, 5, -1, 6),  # requests; the last of an unknown type
    ])


def test_facts_of_each_kind(spark, unit_dims):
    exh, ratings, requests = unit_dims
    rated = transform.rating_facts(presses(spark), exh, ratings).collect()
    assert sorted(map(tuple, rated)) == [(NOON, 3, 4), (NOON, 5, 4), (LATER, 5, 4)]
    asked = transform.request_facts(presses(spark), exh, requests).collect()
    assert sorted(map(tuple, asked)) == [(NOON, 5, 0), (NOON, 5, 1)]


def test_copies_are_counted_by_record(spark, unit_dims):
    rows = transform.dedupe_facts(presses(spark), *unit_dims).collect()
    assert {(r.fact_kind, r.time_at, r.exhibition_id, r.button_id): r.copies for r in rows} == {
        ("rating", NOON, 5, 4): 2, ("rating", LATER, 5, 4): 1, ("rating", NOON, 3, 4): 1,
        ("request", NOON, 5, 0): 1, ("request", NOON, 5, 1): 1}


def test_empty_input_keeps_columns(spark, unit_dims):
    exh, ratings, requests = unit_dims
    none = events(spark, [])
    assert transform.rating_facts(none, exh, ratings).columns == ["time_at", "exhibition_id", "rating_id"]
    assert transform.request_facts(none, exh, requests).count() == 0
    assert transform.transform_events(none, exh, ratings, requests).columns == list(transform.FACT_KEY)


def test_routes(spark):
    rows = transform.route_events(events(spark, [(v, NOON, 0, v, None) for v in range(-3, 5)])).collect()
    assert {r.msg_id: r.route for r in rows} == {-1: "request"} | dict.fromkeys(range(5), "rating")


def _brute_facts(folder):
    """Facts from the brute-force checker and plain-Python lookups over the tables."""
    table = pq.read_table(f"{folder}/kiosk_messages.parquet").to_pydict()
    exh = set(pq.read_table(f"{folder}/exhibitions.parquet").column("exhibition_id").to_pylist())
    rl = pq.read_table(f"{folder}/rating_levels.parquet").to_pydict()
    rt = pq.read_table(f"{folder}/request_types.parquet").to_pydict()
    rating = dict(zip(rl["rating_value"], rl["rating_id"]))
    request = dict(zip(rt["request_value"], rt["request_id"]))
    facts, per_msg = set(), {}
    for m, v, b in zip(table["msg_id"], table["value"], table["broker_ts"]):
        out = feed_oracle.check(v)
        per_msg[m] = (b.date(), out)
        if out["reason"] is not None:
            continue
        instant, site, val, typ = out["event"]
        if site not in exh:
            continue
        if val >= 0 and val in rating:
            facts.add(("rating", instant, site, rating[val]))
        elif val == -1 and typ in request:
            facts.add(("request", instant, site, request[typ]))
    return facts, per_msg


def test_transform_matches_brute_force(spark, odd_dir):
    expected, _ = _brute_facts(odd_dir)
    got = {(r.fact_kind, r.time_at.astimezone(timezone.utc), r.exhibition_id, r.button_id)
           for r in feed.feed_facts(spark, odd_dir).collect()}
    assert got == expected


def test_row_accounting_laws(spark, odd_dir):
    rows = feed.row_accounting(spark, odd_dir).collect()
    _, per_msg = _brute_facts(odd_dir)
    received = Counter(day for day, _ in per_msg.values())
    assert {r.batch_day: r.received for r in rows} == dict(received)
    for r in rows:
        assert min(r.received, r.rejected, r.valid, r.with_exhibition, r.rating_matched,
                   r.request_matched, r.duplicates_removed, r.facts, r.lost) >= 0
        assert r.lost == (r.valid - r.with_exhibition) + (
            r.with_exhibition - r.rating_matched - r.request_matched) + r.duplicates_removed
        assert r.valid == r.received - r.rejected


def test_reports_laws(spark, odd_dir):
    summary = reports.rating_summary_by_exhibition(spark, odd_dir).collect()
    for r in summary:
        assert r.rating_0 + r.rating_1 + r.rating_2 + r.rating_3 + r.rating_4 == r.presses
    rollup = reports.floor_department_rollup(spark, odd_dir).collect()
    total = [r for r in rollup if r.level == "total"]
    assert len(total) == 1
    assert sum(r.presses for r in rollup if r.level == "floor") == total[0].presses
    assert sum(r.presses for r in rollup if r.level == "detail") == total[0].presses
    profile = reports.hourly_press_profile(spark, odd_dir).collect()
    shares = Counter()
    for r in profile:
        shares[(r.exhibition_id, r.fact_kind)] += r.share
    assert all(abs(s - 1) < 1e-9 for s in shares.values())
    styles = reports.kiosk_clock_styles(spark, odd_dir).collect()
    assert all(r.with_offset + r.with_z + r.no_offset == r.parsed for r in styles)
