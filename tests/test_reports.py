"""Reports compared with brute-force Python over the odd tables (nulls, copies, repeated keys)."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import feed_oracle
from museflow.plans import reports


@pytest.fixture(scope="module")
def checked(odd_dir):
    """msg_id -> (msg_key, broker_ts as UTC, value, oracle result), one per distinct record."""
    t = pq.read_table(f"{odd_dir}/kiosk_messages.parquet").to_pydict()
    out = {}
    for m, k, b, v in zip(t["msg_id"], t["msg_key"], t["broker_ts"], t["value"]):
        out[m] = (k, b.astimezone(timezone.utc).replace(tzinfo=None), v, feed_oracle.check(v))
    return out


def naive(ts):
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_kiosk_quality_report(spark, odd_dir, checked):
    per_key = defaultdict(Counter)
    for k, _, _, out in checked.values():
        per_key[k][out["reason"]] += 1
    expected = {}
    for k, reasons in per_key.items():
        records = sum(reasons.values())
        rejected = records - reasons.get(None, 0)
        rej = [(-n, r) for r, n in reasons.items() if r is not None]
        expected[k] = (records, rejected, rejected / records, min(rej)[1] if rej else None)
    got = {r.msg_key: (r.records, r.rejected, r.reject_share, r.top_reason)
           for r in reports.kiosk_quality_report(spark, odd_dir).collect()}
    assert got == expected


def test_late_arrivals_and_delays(spark, odd_dir, checked):
    late, delays = {}, defaultdict(list)
    for m, (k, b, _, out) in checked.items():
        if out["reason"] is None:
            instant = out["event"][0].replace(tzinfo=None)
            d = (b - instant) / timedelta(seconds=1)
            delays[b.date()].append(d)
            if d > 3600:
                late[m] = (k, instant, b, d)
    got = {r.msg_id: (r.msg_key, naive(r.time_at), naive(r.broker_ts), r.delay_seconds)
           for r in reports.late_arrivals_report(spark, odd_dir).collect()}
    assert got.keys() == late.keys()
    for m in got:
        assert got[m][:3] == late[m][:3] and abs(got[m][3] - late[m][3]) < 1e-6
    for r in reports.broker_delay_quantiles(spark, odd_dir).collect():
        values = sorted(delays[r.day])
        assert r.records == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = values[max(0, int((q - 0.01) * len(values)) - 1)]
            hi = values[min(len(values) - 1, int((q + 0.01) * len(values)) + 1)]
            assert lo <= v <= hi


def test_payload_key_inventory(spark, odd_dir, checked):
    counts = Counter()
    for _, _, _, out in checked.values():
        if isinstance(out["doc"], dict):
            counts.update(set(out["doc"]))
    got = {r.key_name: r.records for r in reports.payload_key_inventory(spark, odd_dir).collect()}
    assert got == dict(counts)


def test_approx_distinct_kiosks(spark, odd_dir, checked):
    keys, records = defaultdict(set), Counter()
    for m, (k, b, _, _) in checked.items():
        records[b.date()] += 1
        if k is not None:
            keys[b.date()].add(k)
    for r in reports.approx_distinct_kiosks_daily(spark, odd_dir).collect():
        assert r.records == records[r.day]
        assert abs(r.kiosks - len(keys[r.day])) <= 0.05 * len(keys[r.day])


def test_sampled_reject_audit(spark, odd_dir, checked):
    k = 20
    by_reason = Counter(out["reason"] for _, _, _, out in checked.values() if out["reason"])
    rows = reports.sampled_reject_audit(spark, odd_dir, k=k).collect()
    assert Counter(r.reject_reason for r in rows) == {r: min(k, n) for r, n in by_reason.items()}
    for r in rows:
        assert checked[r.msg_id][3]["reason"] == r.reject_reason
        assert (bytes(r.value) if r.value is not None else None) == checked[r.msg_id][2]
    again = reports.sampled_reject_audit(spark, odd_dir, k=k).collect()
    assert {r.msg_id for r in again} == {r.msg_id for r in rows}


def test_daily_trend_and_rank(spark, odd_dir):
    rated = reports._ratings_with_value(spark, odd_dir, reports.Dimensions(spark, odd_dir)).collect()
    per_day = defaultdict(list)
    for r in rated:
        per_day[(r.exhibition_id, naive(r.time_at).date())].append(r.rating_value)
    trend = {(r.exhibition_id, r.day): r for r in reports.daily_rating_trend(spark, odd_dir).collect()}
    assert trend.keys() == per_day.keys()
    for (e, d), r in trend.items():
        window = [v for dd in range(7) for v in per_day.get((e, d - timedelta(days=dd)), [])]
        assert r.presses == len(per_day[(e, d)])
        assert abs(r.mean_rating - sum(per_day[(e, d)]) / r.presses) < 1e-9
        assert abs(r.mean_rating_7d - sum(window) / len(window)) < 1e-9
    ranks = reports.exhibition_rank_by_day(spark, odd_dir).collect()
    by_day = defaultdict(list)
    for r in ranks:
        by_day[r.day].append(r)
    for day, rows in by_day.items():
        means = sorted({r.mean_rating for r in rows}, reverse=True)
        for r in rows:
            assert r.day_rank == means.index(r.mean_rating) + 1


def test_reconcile_sides(spark, odd_dir):
    rows = reports.reconcile_stored_facts(spark, odd_dir).collect()
    assert {r.side for r in rows} <= {"stream_only", "stored_only"}
    keys = [(r.fact_kind, r.time_at, r.exhibition_id, r.button_id) for r in rows]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("margin", ["0.25", "0"])
def test_rating_drift_alerts(spark, odd_dir, margin):
    per_day = defaultdict(list)
    for r in reports._ratings_with_value(spark, odd_dir, reports.Dimensions(spark, odd_dir)).collect():
        per_day[(r.exhibition_id, naive(r.time_at).date())].append(r.rating_value)
    expected = {}
    for e, d in per_day:
        recent, previous = ([v for back in days for v in per_day.get((e, d - timedelta(days=back)), [])] for days in (range(7), range(7, 14)))
        if previous and Fraction(sum(previous), len(previous)) - Fraction(sum(recent), len(recent)) > Fraction(margin):
            expected[e, d] = (sum(recent) / len(recent), sum(previous) / len(previous))
    found = reports.rating_drift_alerts(spark, odd_dir, Decimal(margin)).collect()
    assert len(found) == len(expected) > 0
    assert {(r.exhibition_id, r.day): (r.mean_7d, r.previous_mean_7d) for r in found} == expected
