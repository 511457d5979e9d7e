"""Store loads: idempotence, batch splits, an interrupted load, ids, reset and repairs."""

import pytest
from pyspark.sql import functions as F

from museflow.plans import ingest, store as store_jobs
from museflow.plans.store import MuseumStore
from museflow.session import fresh_folder
from museflow.sources.tables import read_records, read_table

KEY = ["fact_kind", "time_at", "exhibition_id", "button_id"]


def keys_of(df):
    return {tuple(r) for r in df.select(*KEY).collect()}


def stored_keys(store):
    out = set()
    for kind, (table, _, button) in store_jobs.FACT_TABLES.items():
        out |= {(kind, r.time_at, r.exhibition_id, r[button]) for r in store.read(table).collect()}
    return out


@pytest.fixture(scope="module")
def landed(spark, odd_dir):
    return store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))


@pytest.fixture(scope="module")
def first_load(spark, odd_dir, landed):
    before = {k: set(r[0] for r in landed.read(t).select(i).collect()) for k, (t, i, _) in store_jobs.FACT_TABLES.items()}
    appended = ingest.ingest_records(landed, read_records(spark, odd_dir)).collect()
    return before, appended


def test_appended_ids_unique_and_above_max(first_load):
    before, appended = first_load
    assert appended
    for kind in ("rating", "request"):
        ids = [r.surrogate_id for r in appended if r.fact_kind == kind]
        assert len(ids) == len(set(ids))
        assert min(ids) > max(before[kind])


def test_second_run_appends_nothing(spark, odd_dir, landed, first_load):
    again = ingest.ingest_records(landed, read_records(spark, odd_dir))
    assert again.count() == 0


def test_appended_keys_are_new_feed_facts(spark, odd_dir, first_load):
    _, appended = first_load
    expected = keys_of(ingest.new_rows_only(spark, odd_dir).where(F.col("time_at").isNotNull()))
    assert {(r.fact_kind, r.time_at, r.exhibition_id, r.button_id) for r in appended} == expected


def test_any_split_in_any_order(spark, odd_dir, first_load):
    _, appended = first_load
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    records = read_records(spark, odd_dir)
    parts = [records.where(F.col("kafka_partition") % 3 == i) for i in (2, 0, 1)]
    got = set()
    for part in parts:
        got |= keys_of(ingest.ingest_records(store, part))
    assert got == {(r.fact_kind, r.time_at, r.exhibition_id, r.button_id) for r in appended}


def test_failure_between_appends_heals(spark, odd_dir, first_load):
    _, appended = first_load
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    before = stored_keys(store)

    def stop_after_ratings(kind):
        if kind == "rating":
            raise RuntimeError("stop between the appends")

    with pytest.raises(RuntimeError):
        ingest.ingest_records(store, read_records(spark, odd_dir), after_append=stop_after_ratings)
    ingest.ingest_records(store, read_records(spark, odd_dir))
    after = stored_keys(store)
    assert after - before == {(r.fact_kind, r.time_at, r.exhibition_id, r.button_id) for r in appended}
    for kind, (table, _, button) in store_jobs.FACT_TABLES.items():
        new = store.read(table).exceptAll(read_table(spark, odd_dir, table))
        assert new.count() == new.select("time_at", "exhibition_id", button).distinct().count()


def test_reset_then_rebuild_numbers_from_one(spark, odd_dir):
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    counts = {r.table_name: r.row_count for r in store_jobs.reset_facts(store).collect()}
    assert counts["exhibition_ratings"] == 0 and counts["exhibition_requests"] == 0
    assert counts["exhibitions"] == read_table(spark, odd_dir, "exhibitions").count()
    appended = ingest.ingest_records(store, read_records(spark, odd_dir)).collect()
    for kind in ("rating", "request"):
        ids = sorted(r.surrogate_id for r in appended if r.fact_kind == kind)
        assert ids == list(range(1, len(ids) + 1))


def test_repair_keeps_lowest_id(spark, odd_dir):
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    kept = store_jobs.repair_fact_duplicates(store).collect()
    raw = read_table(spark, odd_dir, "exhibition_ratings").collect()
    lowest = {}
    for r in raw:
        if r.time_at is None:
            continue
        k = (r.time_at, r.exhibition_id, r.rating_id)
        lowest[k] = min(lowest.get(k, r.exhibition_rating_id), r.exhibition_rating_id)
    got_ratings = {r.surrogate_id for r in kept if r.fact_kind == "rating"}
    nulls = {r.exhibition_rating_id for r in raw if r.time_at is None}
    assert got_ratings == set(lowest.values()) | nulls
    again = store_jobs.repair_fact_duplicates(store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, kept))


def test_export_rows_add_up(spark, odd_dir):
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    parts = store_jobs.export_facts_by_day(store, fresh_folder(spark, "test-export")).collect()
    total = sum(r.rows for r in parts)
    assert total == store.read("exhibition_ratings").count() + store.read("exhibition_requests").count()


def test_upsert_summary_equals_recompute(spark, odd_dir):
    store = store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store"))
    path = fresh_folder(spark, "test-summary")
    store_jobs.write_summary(store, path)
    appended = ingest.ingest_records(store, read_records(spark, odd_dir))
    ratings = appended.where(F.col("fact_kind") == "rating")
    merged = store_jobs.upsert_daily_rating_summary(store, path, ratings).collect()
    merged_again = store_jobs.upsert_daily_rating_summary(store, path, ratings).collect()
    scratch = store_jobs.daily_rating_summary(store.read("exhibition_ratings"), store.read("rating_levels"))
    assert sorted(map(tuple, merged)) == sorted(map(tuple, scratch.select(*merged[0].__fields__).collect()))
    assert sorted(map(tuple, merged_again)) == sorted(map(tuple, merged))


def test_setup_stores_only_clean_exhibitions(spark, odd_dir):
    stored = store_jobs.setup_museum_store(spark, odd_dir, fresh_folder(spark, "test-store")).collect()
    raw = read_table(spark, odd_dir, "exhibitions").collect()
    floors = {r.floor_name: r.floor_id for r in read_table(spark, odd_dir, "floors").collect()}
    public_ids = [r.public_id for r in raw]

    def clean(r):
        blank = lambda s: s is not None and s.strip(" ") == ""
        return (
            r.exhibition_name is not None and r.floor_name in floors and r.exhibition_start_date is not None
            and r.public_id is not None and not blank(r.exhibition_name) and not blank(r.public_id)
            and not blank(r.description) and len(r.exhibition_name) <= 50 and len(r.public_id) <= 10
            and str(r.exhibition_start_date) <= "2026-06-01" and public_ids.count(r.public_id) == 1
        )

    assert {r.exhibition_id for r in stored} == {r.exhibition_id for r in raw if clean(r)}
    assert all(r.floor_id is not None for r in stored)


def test_stage_batch_round_trip(spark, odd_dir):
    store = MuseumStore(spark, fresh_folder(spark, "test-store"))
    facts = spark.createDataFrame(
        [(None, 1, 2), (None, 1, 2)], "time_at timestamp, exhibition_id int, rating_id int"
    ).union(read_table(spark, odd_dir, "exhibition_ratings").select("time_at", "exhibition_id", "rating_id")).distinct()
    staged = store_jobs.stage_batch(store, facts)
    assert sorted(map(tuple, staged.collect()), key=str) == sorted(map(tuple, facts.collect()), key=str)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("museflow_stage_")]


def test_backfill_gives_the_keys_of_an_exhibition_listed_in_time(spark, odd_dir):
    records = read_records(spark, odd_dir)
    early, late = (store_jobs.import_landed(spark, odd_dir, fresh_folder(spark, "test-store")) for _ in range(2))
    site = next(s for s in range(6) if s not in {r.exhibition_id for r in early.read("exhibitions").collect()})
    row = spark.createDataFrame([(site, "Made up", *[None] * 5)] * 2, early.schemas["exhibitions"])
    early.add_to_dimension("exhibitions", row.limit(1))
    ingest.ingest_records(early, records)
    ingest.ingest_records(late, records)
    top = {k: late.read(t).agg(F.max(i)).first()[0] for k, (t, i, _) in store_jobs.FACT_TABLES.items()}
    appended = ingest.backfill_exhibitions(late, records, row).collect()
    assert appended and all(r.exhibition_id == site and r.surrogate_id > top[r.fact_kind] for r in appended)
    assert stored_keys(late) == stored_keys(early)
    assert late.read("exhibitions").where(F.col("exhibition_id") == site).count() == 1
    assert ingest.backfill_exhibitions(late, records, row).count() == 0
