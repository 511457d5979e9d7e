"""Work per task and per record: payloads are parsed once, in tasks of a fair size."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from museflow import schemas
from museflow.functions.event_time import with_event_time
from museflow.functions.payload import may_hold_number
from museflow.operators import validate
from museflow.plans import ingest, reports, store as store_jobs
from museflow.session import fresh_folder
from museflow.sources.tables import spread
from museflow.streaming import views
from helpers import BROKER_TS, payload, records


@pytest.fixture()
def feed_dir(spark):
    """Made-up records of two kiosks on two days; the first one landed twice."""
    rows = [(i % 60, 0, i, BROKER_TS + timedelta(days=i % 2), f"ksk-{i % 4 // 2}", bytearray(payload(val=i % 3))) for i in range(61)]
    folder = fresh_folder(spark, "test-feed")
    spark.createDataFrame(rows, schemas.RECORD_SCHEMA).write.parquet(f"{folder}/kiosk_messages.parquet")
    return folder


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_full_task_among_empty_ones_is_dealt_out(spark):
    cores = spark.sparkContext.defaultParallelism
    lopsided = spark.range(0, 8000, numPartitions=1).withColumnRenamed("id", "msg_id").repartition(4 * cores, F.lit(1))
    dealt = spread(lopsided)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 2 * 8000 / cores


def test_kiosk_sketches_are_kept_per_day(spark, feed_dir):
    days = reports.approx_distinct_kiosks_daily(spark, feed_dir)
    assert [(r.kiosks, r.records) for r in days.orderBy("day").collect()] == [(2, 30), (2, 30)]
    assert not [x for x in plan_of(days).splitlines() if "approx_count_distinct" in x and "msg_id" in x]


def test_batch_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    table = views.distinct_records(fresh_folder(spark, "test-once"))
    table.start(spark)
    rows = records(spark, [payload()] * 20).withColumn("msg_key", F.udf(count, "string")("msg_key"))
    assert table.add(rows, 0).count() == 20 and seen.value == 20


def test_time_text_is_matched_once_and_converted_once(spark):
    made = spark.createDataFrame([("2024-07-01T10:00+23:30",), ("2024-07-01T10:00+24:00",), (None,)], "s string").repartition(1)
    timed = with_event_time(made, "s", "t")
    assert [r.t.instant and r.t.instant.isoformat() for r in timed.collect()] == ["2024-06-30T10:30:00", None, None]
    plan = timed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and plan.count("try_cast(") == 1 and "regexp_replace" not in plan


def test_local_time_reading_needs_no_second_parse(spark):
    times = ["2024-07-01T10:00:00", "2024-07-01T10:00:00Z", "2024-07-01T10:00:00+02:00", "2024-07-01", "2024-13-01", "2024-07-01T12:04:00"]
    raw = records(spark, [payload(at=t) for t in times] + [None, b"[1]"])
    as_of = BROKER_TS.replace(month=7, hour=11, minute=0)
    moved = validate.read_as_local_time(validate.annotate_records(raw, as_of=as_of), "Europe/London", as_of)
    again = validate.annotate_records(raw, as_of=as_of, zone="Europe/London")
    assert sorted(map(str, moved.select(*again.columns).collect())) == sorted(map(str, again.collect()))


def test_repair_parses_each_payload_once(spark, odd_dir, monkeypatch):
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    calls, annotate = [], validate.annotate_records
    monkeypatch.setattr(validate, "annotate_records", lambda *a, **k: calls.append(1) or annotate(*a, **k))
    ingest.repair_times(store, store.spark.read.parquet(f"{odd_dir}/kiosk_messages.parquet"), "Europe/London")
    assert len(calls) == 1


def test_payloads_that_name_another_site_need_no_parse(spark):
    """Made-up payloads: whatever validation reads as site 4 or 0 must pass the look at the text."""
    named = [b'{"at":"2024-01-01T10:00:00","val":3,"site":%s}' % s for s in (
        b"4", b'"4"', b' \n"004"', b'"\\u0034"', b"0", b"-0", b'"000"', b"1", b'"14"', b"40", b'"3"', b"5", b'1,"site" : 4', b'4,"site":2')]
    named.append(b'{"at":"2024-01-01T10:00:00","val":3,"s\\u0069te":4}')
    raw = records(spark, [*named, None, b"[4]", b"\xff4"])
    site = {r.msg_id: r.site_value for r in validate.annotate_records(raw, as_of=BROKER_TS).collect()}
    wanted = {k for k, v in site.items() if v in (0, 4)}
    passed = {r.msg_id for r in raw.where(may_hold_number(F.col("value"), "site", [0, 4])).collect()}
    assert len(wanted) == 9 and wanted <= passed and len(passed) <= len(wanted) + 1


def test_backfill_parses_only_payloads_of_the_added_exhibition(spark, odd_dir, monkeypatch):
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    raw = records(spark, [payload(site=4, at=f"2024-01-01T1{i}:00:00") for i in range(3)] + [payload(site=1)] * 30)
    late = spark.createDataFrame([(4, "Made up", *[None] * 5)], store.schemas["exhibitions"])
    parsed, annotate = [], validate.annotate_records
    monkeypatch.setattr(validate, "annotate_records", lambda r, **k: parsed.append(r.count()) or annotate(r, **k))
    assert ingest.backfill_exhibitions(store, raw, late).count() == 3 and parsed == [3]
