"""Streams over a landing folder give the same results as the batch jobs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from museflow.functions.event_time import utc_hour_start
from museflow.plans import feed, ingest as batch_ingest, store as store_jobs
from museflow.session import fresh_folder, materialize
from museflow.sources.stream import landed_record_stream
from museflow.sources.tables import Dimensions, read_records, read_table
from museflow.streaming import ingest, views

FILES = 3


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    """The small table's records in a few files, the newest broker days first: a backlog read out of order."""
    folder = fresh_folder(spark, "test-landing")
    records = read_table(spark, small_dir, "kiosk_messages")
    ordered = materialize(records.repartitionByRange(FILES, F.desc("broker_ts"), "kafka_partition", "kafka_offset").withColumn(
        "_slot", F.spark_partition_id()
    ))
    for slot in range(FILES):
        ordered.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.mode("append").parquet(folder)
    return folder


def stream(spark, landing):
    return landed_record_stream(spark, landing, max_files_per_trigger=1)


def run(stream_df, fn, checkpoint=None):
    q = (stream_df.writeStream.foreachBatch(fn)
         .option("checkpointLocation", checkpoint or fresh_folder(stream_df.sparkSession, "test-cp"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert q.exception() is None


def key_set(df):
    return {(r.fact_kind, r.time_at, r.exhibition_id, r.button_id) for r in df.collect()}


def test_stream_ingest_equals_batch_and_resumes(spark, small_dir, landing):
    batch_store = store_jobs.import_landed(spark, small_dir, fresh_folder(spark, "test-store"))
    expected = key_set(batch_ingest.ingest_records(batch_store, read_records(spark, small_dir)))

    store = store_jobs.import_landed(spark, small_dir, fresh_folder(spark, "test-store"))
    marks = ingest.id_marks(store)
    checkpoint = fresh_folder(spark, "test-cp")

    def fail_once(batch_id, kind, state={"fired": False}):
        if batch_id == 1 and kind == "rating" and not state["fired"]:
            state["fired"] = True
            raise RuntimeError("stopped between the appends")

    with pytest.raises(Exception):
        ingest.run_until_caught_up(stream(spark, landing), store, checkpoint, after_append=fail_once)
    ingest.run_until_caught_up(stream(spark, landing), store, checkpoint)
    appended = ingest.appended_since(store, marks)
    assert key_set(appended) == expected
    assert appended.count() == len(expected)
    for kind in ("rating", "request"):
        ids = [r.surrogate_id for r in appended.where(F.col("fact_kind") == kind).collect()]
        assert len(ids) == len(set(ids)) and min(ids) > marks[kind]


def test_facts_and_totals_survive_a_stop_between_them(spark, small_dir, landing):
    dims = ingest.SnapshotDimensions(Dimensions(spark, small_dir))
    totals = views.RunningCounts(fresh_folder(spark, "test-counts"))
    windows = views.WindowCounts(fresh_folder(spark, "test-windows"), dims)
    stops = [1]

    def count(new_facts, batch_id):
        if batch_id in stops:
            stops.remove(batch_id)
            raise RuntimeError("stopped after the facts were stored, before they were counted")
        totals(new_facts, batch_id)
        windows(new_facts, batch_id)

    facts = views.UnseenFacts(dims, fresh_folder(spark, "test-seen"), then=count)
    for table in (facts.seen, totals, windows):
        table.start(spark)
    checkpoint = fresh_folder(spark, "test-cp")
    with pytest.raises(Exception):
        run(stream(spark, landing), ingest.NonEmptyBatches(facts), checkpoint)
    run(stream(spark, landing), ingest.NonEmptyBatches(facts), checkpoint)

    expected = key_set(feed.feed_facts(spark, small_dir))
    emitted = facts.seen.read(spark)
    assert key_set(emitted) == expected and emitted.count() == len(expected)
    got = {(r.exhibition_id, r.fact_kind, r.button_id): r.facts for r in totals.read(spark).collect()}
    assert got == dict(Counter((e, k, b) for k, _, e, b in expected))
    levels = read_table(spark, small_dir, "rating_levels")
    by_hour = feed.rating_facts(spark, small_dir).join(levels, "rating_id").groupBy(
        utc_hour_start(F.col("time_at")).alias("w"), "exhibition_id", "rating_value").count().collect()
    assert {(r.window_start, r.exhibition_id, r.rating_value): r.presses for r in windows.read(spark).collect()} == {
        (r.w, r.exhibition_id, r.rating_value): r["count"] for r in by_hour}


def test_every_record_and_event_arrives_once(spark, small_dir, landing):
    records = views.distinct_records(fresh_folder(spark, "test-records"))
    records.start(spark)
    run(stream(spark, landing), records.add)
    expected = read_table(spark, small_dir, "kiosk_messages").distinct()
    got = records.read(spark)
    assert got.count() == expected.count() and got.exceptAll(expected).isEmpty()

    dims = ingest.SnapshotDimensions(Dimensions(spark, small_dir))
    events = views.distinct_enriched_events(fresh_folder(spark, "test-events"))
    events.start(spark)
    run(views.enriched_events(stream(spark, landing), dims), events.add)
    whole = views.enriched_events(read_table(spark, small_dir, "kiosk_messages"), dims).distinct()
    assert events.read(spark).count() == whole.count() and events.read(spark).exceptAll(whole).isEmpty()


def test_ingest_keeps_reject_reasons(spark, small_dir, landing):
    store = store_jobs.import_landed(spark, small_dir, fresh_folder(spark, "test-store"))
    ingest.run_until_caught_up(stream(spark, landing), store, fresh_folder(spark, "test-cp"), quarantine=True)
    expected = batch_ingest.quarantine_rejected_messages(spark, small_dir).select("msg_id", "reject_reason")
    got = store.read("quarantine").select("msg_id", "reject_reason")
    assert got.count() == expected.count() > 0 and got.exceptAll(expected).isEmpty()


def test_hook_sees_each_nonempty_batch(spark, small_dir, landing):
    calls = []
    run(stream(spark, landing), ingest.NonEmptyBatches(lambda df, bid: calls.append((bid, df.count()))))
    assert len(calls) == FILES
    assert sum(n for _, n in calls) == read_table(spark, small_dir, "kiosk_messages").count()
