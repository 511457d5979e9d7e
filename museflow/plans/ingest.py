"""Batch ingest of landed kiosk records into a museum store, and the load jobs.

``ingest_records`` is the whole pipeline for one batch: validate every record,
turn the valid ones into distinct facts, grade the rows lost, and append the
facts the store does not hold yet. Running it again, or on any split of the
records into batches in any order, stores the same keys.

The job functions taking (spark, data_dir) build a fresh store from the landed
tables under the session's checkpoint folder and run one step against it.
"""

import logging
from datetime import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from museflow import config, schemas
from museflow.functions.event_time import utc_date
from museflow.functions.payload import may_hold_number
from museflow.operators import accounting, keys, transform, validate
from museflow.plans import feed
from museflow.plans import store as store_jobs
from museflow.plans.store import MuseumStore
from museflow.session import fresh_folder, materialize
from museflow.sources.tables import bounded_broadcast, read_records, read_table

log = logging.getLogger(__name__)


class StoreDimensions:
    """The store's lookup tables, size-checked for broadcast."""

    def __init__(self, store: MuseumStore):
        self.exhibitions = bounded_broadcast(store.read("exhibitions"))
        self.rating_levels = bounded_broadcast(store.read("rating_levels"))
        self.request_types = bounded_broadcast(store.read("request_types"))


def ingest_records(store: MuseumStore, records: DataFrame, as_of=config.DEFAULT_AS_OF,
                   dims=None, after_append=None, label: str = "batch", report=None,
                   quarantine: bool = False, note: str | None = None) -> DataFrame:
    """Validate, transform, grade and load one batch of raw records.

    Returns the facts appended (fact_kind, time_at, exhibition_id, button_id,
    surrogate_id). A batch without valid records appends nothing and gets no
    grade. The batch is validated once: its facts, with the records behind each,
    are kept (memory, then disk) for the grading and both appends. ``report``, if
    given, receives the batch's counts: received, valid, lost and severity. With
    ``quarantine``, rejected records are stored with their reason, under the same
    commit as the facts. A ``note`` is kept with the commit, which is then made
    even if nothing is new.
    """
    dims = dims or StoreDimensions(store)
    checked, rejects = None, []
    if quarantine:
        # Payloads are kept for rejected records only, and of the checks what events and the quarantine take.
        checked = validate.annotate_records(records, as_of=as_of).select(*schemas.QUARANTINE.fieldNames(), *validate.EVENT_COLUMNS).withColumn(
            "value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        rejects = store_jobs.stage_rejects(store, checked.where(F.col("reject_reason").isNotNull()))
    typed = accounting.typed_checks(checked) if quarantine else accounting.typed_records(records, as_of)
    counted = accounting.counted_facts(
        typed, dims.exhibitions, dims.rating_levels, dims.request_types
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = accounting.batch_totals(counted)
        if report is not None:
            report(totals)
        if totals["severity"] is None:
            log.info("%s: no valid record, nothing to load", label)
            if rejects or note:
                store.commit(rejects, note=note)
            return store.spark.createDataFrame([], APPENDED_SCHEMA)
        log.log(logging.INFO if totals["severity"] == config.SEVERITY_INFO else logging.WARNING,
                "%s: %d of %d valid records produced no fact (%s)", label, totals["lost"], totals["valid"], totals["severity"])
        facts = counted.where(F.col("fact_kind").isNotNull()).select(*transform.FACT_KEY)
        return store_jobs.load_facts(store, facts, after_append=after_append, note=note, add=rejects)
    finally:
        counted.unpersist()
        if checked is not None:
            checked.unpersist()


APPENDED_SCHEMA = "fact_kind string, time_at timestamp, exhibition_id int, button_id int, surrogate_id bigint"


def _landed_store(spark: SparkSession, data_dir: str) -> MuseumStore:
    return store_jobs.import_landed(spark, data_dir, fresh_folder(spark, "store"))


def _feed_facts(spark: SparkSession, data_dir: str, store: MuseumStore) -> DataFrame:
    dims = StoreDimensions(store)
    events = validate.valid_events(read_records(spark, data_dir), distinct=False)
    # Loads read the facts several times; the feed itself is validated once.
    return materialize(transform.transform_events(events, dims.exhibitions, dims.rating_levels, dims.request_types))


def kiosk_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed records as one batch into a store holding the landed fact tables; the facts appended."""
    store = _landed_store(spark, data_dir)
    return ingest_records(store, read_records(spark, data_dir))


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's distinct facts loaded into both stored tables; the facts appended."""
    store = _landed_store(spark, data_dir)
    return store_jobs.load_facts(store, _feed_facts(spark, data_dir, store))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's rating facts appended to exhibition_ratings; the rows appended."""
    store = _landed_store(spark, data_dir)
    facts = transform.facts_of_kind(_feed_facts(spark, data_dir, store), "rating", "rating_id")
    return store_jobs.load_ratings(store, facts).select(
        "exhibition_rating_id", "time_at", "exhibition_id", "rating_id"
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's help-request facts appended to exhibition_requests; the rows appended."""
    store = _landed_store(spark, data_dir)
    facts = transform.facts_of_kind(_feed_facts(spark, data_dir, store), "request", "request_id")
    return store_jobs.load_requests(store, facts).select(
        "exhibition_request_id", "time_at", "exhibition_id", "request_id"
    )


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's facts whose natural key is not yet stored in their kind's table."""
    return keys.new_facts_only(
        feed.feed_facts(spark, data_dir),
        read_table(spark, data_dir, "exhibition_ratings"),
        read_table(spark, data_dir, "exhibition_requests"),
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rating facts numbered above the stored maximum exhibition_rating_id."""
    stored = read_table(spark, data_dir, "exhibition_ratings")
    ratings = transform.facts_of_kind(feed.feed_facts(spark, data_dir), "rating", "rating_id")
    fresh = keys.new_rows_only(ratings, stored, "rating_id", "rating_id")
    start = keys.max_id(stored, "exhibition_rating_id")
    return keys.assign_surrogate_keys(
        fresh, ["time_at", "exhibition_id", "rating_id"], "exhibition_rating_id", start
    ).select("time_at", "exhibition_id", "rating_id", "exhibition_rating_id")


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's rating facts staged in a fresh table, read back, the table dropped."""
    store = MuseumStore(spark, fresh_folder(spark, "store"))
    return store_jobs.stage_batch(store, feed.rating_facts(spark, data_dir))


def setup_museum_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new store seeded from the landed rows; the exhibitions that meet every constraint."""
    return store_jobs.setup_museum_store(spark, data_dir, fresh_folder(spark, "store"))


def seed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dimension tables written to a new store; their row counts."""
    return store_jobs.seed_dimensions(spark, data_dir, fresh_folder(spark, "store"))


def reset_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A store holding the landed tables, its fact tables emptied; every table's row count."""
    return store_jobs.reset_facts(_landed_store(spark, data_dir))


def repair_fact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed fact tables rewritten without repeated natural keys; the rows kept."""
    return store_jobs.repair_fact_duplicates(_landed_store(spark, data_dir))


def export_facts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed fact tables exported by kind and UTC day; rows per written partition."""
    store = _landed_store(spark, data_dir)
    return store_jobs.export_facts_by_day(store, fresh_folder(spark, "export"))


def upsert_daily_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily rating summary of the stored ratings, merged with the ratings one batch ingest appends."""
    store = _landed_store(spark, data_dir)
    summary_path = fresh_folder(spark, "summary")
    store_jobs.write_summary(store, summary_path)
    appended = ingest_records(store, read_records(spark, data_dir))
    ratings = appended.where(F.col("fact_kind") == "rating")
    return store_jobs.upsert_daily_rating_summary(store, summary_path, ratings)


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record with its reason, written to a store's quarantine and read back."""
    store = MuseumStore(spark, fresh_folder(spark, "store"))
    checked = validate.annotate_records(read_records(spark, data_dir))
    store.commit(store_jobs.stage_rejects(store, materialize(checked.where(F.col("reject_reason").isNotNull()).select(
        *schemas.QUARANTINE.fieldNames()))))
    return store.read("quarantine")


def replay_quarantine(store: MuseumStore, as_of=config.DEFAULT_AS_OF, dims=None, **rules) -> DataFrame:
    """Validate the quarantined records again under changed ``rules`` and load the facts of those that pass.

    ``rules`` are arguments of ``validate.annotate_records``, such as opens and
    closes. Passing records leave the quarantine, whether their facts are new or
    not; the others stay with the reason that the rules now give. Only days with
    a record that passes or changes its reason are rewritten, under the same
    commit as the facts. Returns the facts appended; a second replay has none.
    """
    dims = dims or StoreDimensions(store)
    state = store.commits.latest()
    held = store.read("quarantine", state).withColumnRenamed("reject_reason", "old_reason")
    checked = materialize(validate.annotate_records(held, as_of=as_of, **rules).select(
        *schemas.QUARANTINE.fieldNames(), *validate.EVENT_COLUMNS, "old_reason"))
    changed = store_jobs.days_of(checked.where(~F.col("reject_reason").eqNullSafe(F.col("old_reason"))), "broker_ts")
    if not changed:
        return store.spark.createDataFrame([], APPENDED_SCHEMA)
    days = F.array(*(F.lit(day) for day in changed))  # never null: every record has a broker time
    stay = checked.where(F.col("reject_reason").isNotNull() & F.array_contains(days, utc_date(F.col("broker_ts"))))
    events = validate.typed_events(checked).where(F.col("reject_reason").isNull())
    facts = materialize(transform.transform_events(events, dims.exhibitions, dims.rating_levels, dims.request_types))
    return store_jobs.load_facts(store, facts, note="replay quarantine", add=store.write_parts("quarantine", stay),
                                 drop=state.of("quarantine", set(changed)))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts that the feed's rejected records give once opening hours become 08:00 to 20:00."""
    store = _landed_store(spark, data_dir)
    ingest_records(store, read_records(spark, data_dir), quarantine=True)
    return replay_quarantine(store, opens=time(8), closes=time(20))


def repair_times(store: MuseumStore, records: DataFrame, zone: str, as_of=config.DEFAULT_AS_OF, dims=None) -> DataFrame:
    """Correct stored facts whose records wrote local time of ``zone`` without an offset, which was read as UTC.

    Returns the keys that the records give under one reading only, with change
    'removed' (read as UTC) or 'added' (read as local time). Stored rows of
    removed keys are deleted and added keys appended, with one commit. Only days
    that hold a removed key are rewritten. Repairing again changes no table.
    Payloads are parsed once for both readings.
    """
    dims = dims or StoreDimensions(store)
    checked = validate.annotate_records(records.select("msg_id", "value"), as_of=as_of).drop("value").persist(StorageLevel.MEMORY_AND_DISK)

    def facts(reading: DataFrame) -> DataFrame:
        events = validate.typed_events(reading).where(F.col("reject_reason").isNull())
        return transform.transform_events(events, dims.exhibitions, dims.rating_levels, dims.request_types)

    try:
        readings = facts(checked).withColumn("reading", F.lit("removed")).unionByName(
            facts(validate.read_as_local_time(checked, zone, as_of)).withColumn("reading", F.lit("added")))
        changes = materialize(readings.groupBy(*transform.FACT_KEY).agg(F.min("reading").alias("change"), F.count("*").alias("n"))
                              .where(F.col("n") == 1).drop("n"))
    finally:
        checked.unpersist()
    add, drop = store_jobs.stage_deletes(store, changes.where(F.col("change") == "removed"))
    store_jobs.load_facts(store, changes.where(F.col("change") == "added").drop("change"), note="repair times", add=add, drop=drop)
    return changes


def repair_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's facts stored an hour late in summer, moved to London time in both tables; the keys that changed."""
    store = _landed_store(spark, data_dir)
    records = read_records(spark, data_dir)
    ingest_records(store, records)
    return repair_times(store, records, "Europe/London")


def backfill_exhibitions(store: MuseumStore, records: DataFrame, exhibitions: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Add exhibitions that were listed after their kiosks went live, and load the presses dropped until then.

    ``exhibitions`` has the columns of the stored table; rows whose exhibition_id is listed already are left
    out, and of several rows with one new id one is added. Returns the facts appended. They are loaded before the exhibition is listed: a run
    that stops in between is completed by the next one, and a second run appends nothing.
    Only payloads that may name an added exhibition are parsed.
    """
    dims = StoreDimensions(store)
    listed = dims.exhibitions.select("exhibition_id")
    added = bounded_broadcast(materialize(exhibitions.where("exhibition_id is not null").dropDuplicates(["exhibition_id"])
                                          .join(listed, "exhibition_id", "left_anti")))
    if added.isEmpty():
        return store.spark.createDataFrame([], APPENDED_SCHEMA)
    # At most one row per number that a kiosk can report.
    sites = [r[0] for r in added.where(F.col("exhibition_id").between(config.SITE_MIN, config.SITE_MAX)).select("exhibition_id").collect()]
    named = records.where(may_hold_number(F.col("value"), "site", sites) if sites else F.lit(False))
    events = validate.valid_events(named, as_of=as_of, distinct=False)
    facts = materialize(transform.transform_events(events, added, dims.rating_levels, dims.request_types))
    appended = store_jobs.load_facts(store, facts, note="backfill exhibitions")
    store.add_to_dimension("exhibitions", added)
    return appended
