"""Commits of the store: atomic loads, compaction, quarantine replay and time repair, on rows made up here."""

from datetime import date, datetime, time, timezone

import pytest

from museflow.plans import ingest, store as store_jobs
from museflow.plans.daily_tables import DailyTables
from museflow.session import fresh_folder

from helpers import payload, records

DAY = "2026-04-15T"  # British Summer Time


def new_store(spark, data_dir):
    store = store_jobs.MuseumStore(spark, fresh_folder(spark, "test-store"), store_jobs.schemas.EXHIBITION_SEED)
    for name in store_jobs.DIMENSIONS:
        store.write_dimension(name, store_jobs.read_table(spark, data_dir, name))
    return store


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def stored(store, state=None):
    """(kind, time, exhibition, button, id) of every stored fact, in order."""
    return sorted((kind, r.time_at.astimezone(timezone.utc), r.exhibition_id, r[button], r[key])
                  for kind, (table, key, button) in store_jobs.FACT_TABLES.items() for r in store.read(table, state).collect())


def test_readers_see_both_tables_of_a_batch_or_neither(spark, small_dir):
    store = new_store(spark, small_dir)
    batch = records(spark, [payload(at=DAY + "10:00:00Z"), payload(at=DAY + "10:00:00Z", val=-1, type=1)])
    seen = []

    def stop(kind):
        seen.append(len(stored(store)))
        if kind == "request":
            raise RuntimeError("stop before the commit")

    with pytest.raises(RuntimeError):
        ingest.ingest_records(store, batch, after_append=stop)
    assert seen == [0, 0] and stored(store) == []
    assert ingest.ingest_records(store, batch).count() == 2
    first = store.commits.latest()
    assert first.highest_ids == {"exhibition_ratings": 1, "exhibition_requests": 1}
    ingest.ingest_records(store, records(spark, [payload(at=DAY + "11:00:00Z")]))
    assert [f[4] for f in stored(store)] == [1, 2, 1] and len(stored(store, first)) == 2
    again = store_jobs.MuseumStore(spark, store.root, store_jobs.schemas.EXHIBITION_SEED)
    assert again.commits.latest() == store.commits.latest()


def test_small_files_of_a_day_are_merged(spark):
    tables = DailyTables(spark, fresh_folder(spark, "test-tables"), {"t": store_jobs.schemas.EXHIBITION_RATINGS}, {"t": "time_at"})
    rows = [[(10 * k + i, utc(f"2026-04-{day}T10:00:00"), 1, i) for i, day in enumerate((10, 11, 11))] + [(10 * k + 9, None, 1, 1)]
            for k in range(5)]
    for batch in rows:
        tables.commit(tables.write_parts("t", spark.createDataFrame(batch, tables.schemas["t"])))
    tables.commit(tables.write_parts("t", spark.createDataFrame([(99, utc("2026-04-12T10:00:00"), 1, 1)], tables.schemas["t"])))
    before = tables.commits.latest()
    whole = sorted(tables.read_parts("t", before.of("t")).collect(), key=str)
    add, drop = tables.stage_merge("t", before.of("t"), 128 << 20)
    after = tables.commit(add, drop)
    assert {p.day: (p.rows, p.files) for p in after.of("t")} == {
        date(2026, 4, 10): (5, 1), date(2026, 4, 11): (10, 1), date(2026, 4, 12): (1, 1), None: (5, 1)}
    assert len(after.parts) == 4 and all(p in before.parts for p in after.parts if p.day == date(2026, 4, 12))
    assert sorted(tables.read_parts("t", after.of("t")).collect(), key=str) == whole
    assert tables.stage_merge("t", after.of("t"), 128 << 20) == ([], [])
    add, _ = tables.stage_merge("t", before.of("t"), sum(p.bytes for p in before.parts if p.day == date(2026, 4, 11)) // 2)
    assert {p.day: p.files for p in add}[date(2026, 4, 11)] == 2
    assert sorted(tables.read_parts("t", add).collect(), key=str) == [r for r in whole if r[0] != 99]


def test_replay_loads_what_new_hours_allow(spark, small_dir):
    store = new_store(spark, small_dir)
    payloads = [payload(at=DAY + "10:00:00Z"), payload(at=DAY + "08:10:00Z"), payload(at=DAY + "08:10:00Z"),
                payload(at=DAY + "08:10:00Z", val=9), payload(at=DAY + "23:00:00Z"), None]
    ingest.ingest_records(store, records(spark, payloads), quarantine=True)
    ingest.ingest_records(store, records(spark, payloads), quarantine=True)  # the batch is replayed
    held = lambda: sorted((r.msg_id, r.reject_reason, r.value) for r in store.read("quarantine").collect())
    assert [r[:2] for r in held()] == [(2, "outside_hours"), (3, "outside_hours"), (4, "outside_hours"), (5, "outside_hours"),
                                       (6, "null_payload")]
    assert held()[0][2] == payloads[1]
    appended = ingest.replay_quarantine(store, opens=time(8), closes=time(20)).collect()
    assert [(r.fact_kind, r.time_at.astimezone(timezone.utc), r.surrogate_id) for r in appended] == [("rating", utc(DAY + "08:10:00"), 2)]
    assert [r[:2] for r in held()] == [(4, "bad_val"), (5, "outside_hours"), (6, "null_payload")]
    kept = stored(store)
    assert ingest.replay_quarantine(store, opens=time(8), closes=time(20)).count() == 0 and stored(store) == kept


def test_local_times_move_by_an_hour_in_summer_only(spark, small_dir):
    store = new_store(spark, small_dir)
    feed = records(spark, [
        payload(at=DAY + "10:00:00"), payload(at=DAY + "12:00:00+01:00"), payload(at="2026-03-10T10:00:00"),
        payload(at=DAY + "15:00:00"), payload(at=DAY + "15:00:00Z"),  # one fact under both readings of the first
    ])
    ingest.ingest_records(store, feed)
    changes = {(r.time_at.astimezone(timezone.utc), r.change) for r in ingest.repair_times(store, feed, "Europe/London").collect()}
    assert changes == {(utc(DAY + "10:00:00"), "removed"), (utc(DAY + "09:00:00"), "added"), (utc(DAY + "14:00:00"), "added")}
    times = {utc(DAY + h) for h in ("09:00:00", "11:00:00", "14:00:00", "15:00:00")} | {utc("2026-03-10T10:00:00")}
    after = stored(store)
    assert {f[1] for f in after} == times and len(after) == 5 and len({f[4] for f in after}) == 5
    ingest.repair_times(store, feed, "Europe/London")
    assert stored(store) == after
