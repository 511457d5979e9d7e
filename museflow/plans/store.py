"""The museum store: typed Parquet tables in one folder, and the jobs that write them.

Layout under the store root:

* ``floors``, ``departments``, ``request_types``, ``rating_levels`` and
  ``exhibitions``: small dimension tables, rewritten whole;
* ``exhibition_ratings``, ``exhibition_requests`` and ``quarantine``: facts and
  rejected records, in folders by job and UTC day;
* ``commits``: which of these folders count (see ``plans.daily_tables``), and the
  highest surrogate id of each fact table;
* ``exhibition_rejects``: seed rows refused.

Loads are insert-if-absent: a batch's facts are anti-joined with the stored
keys of the same days, numbered above the highest id and written to new
folders. Both fact tables change with one commit. A replayed or half-finished
batch therefore stores nothing twice, and no reader sees half a batch.
"""

import logging
import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from museflow import config, schemas
from museflow.functions.event_time import utc_date
from museflow.operators import constraints, keys
from museflow.plans.daily_tables import Commit, DailyTables, Part, days_of
from museflow.session import fresh_folder, materialize
from museflow.sources.tables import bounded_broadcast, read_table

log = logging.getLogger(__name__)

DIMENSIONS = ("floors", "departments", "request_types", "rating_levels", "exhibitions")
FACTS = ("exhibition_ratings", "exhibition_requests")
STORE_SCHEMAS = {
    "floors": schemas.FLOORS,
    "departments": schemas.DEPARTMENTS,
    "request_types": schemas.REQUEST_TYPES,
    "rating_levels": schemas.RATING_LEVELS,
    "exhibitions": schemas.EXHIBITION,
    "exhibition_ratings": schemas.EXHIBITION_RATINGS,
    "exhibition_requests": schemas.EXHIBITION_REQUESTS,
    "quarantine": schemas.QUARANTINE,
}
# Tables in folders by day, with the column that the day is taken from.
DAILY_TABLES = {"exhibition_ratings": "time_at", "exhibition_requests": "time_at", "quarantine": "broker_ts"}
# Fact kind -> (table, id column, button column).
FACT_TABLES = schemas.FACT_TABLES
FACT_ID = {table: id_col for table, id_col, _ in FACT_TABLES.values()}


class MuseumStore(DailyTables):
    """Typed tables under one root folder (local path or distributed file system URI)."""

    def __init__(self, spark: SparkSession, root: str, exhibition_schema: T.StructType = schemas.EXHIBITION):
        super().__init__(spark, root, STORE_SCHEMAS | {"exhibitions": exhibition_schema}, DAILY_TABLES)

    def read(self, name: str, state: Commit | None = None) -> DataFrame:
        """A table with its declared columns; ``state`` picks an earlier commit of the daily tables."""
        if name in DAILY_TABLES:
            return self.read_parts(name, (state or self.commits.latest()).of(name))
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def write_dimension(self, name: str, df: DataFrame) -> None:
        """Replace a dimension table whole."""
        cols = self.schemas[name].fieldNames()
        df.select(*cols).write.mode("overwrite").parquet(self.path(name))

    def add_to_dimension(self, name: str, df: DataFrame) -> None:
        """Append rows to a dimension table."""
        df.select(*self.schemas[name].fieldNames()).write.mode("append").parquet(self.path(name))

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def create_tables(self) -> None:
        """(Re)create all seven tables empty, with their declared types."""
        for name in DIMENSIONS:
            empty = self.spark.createDataFrame([], self.schemas[name])
            empty.write.mode("overwrite").parquet(self.path(name))
        self.commit(drop=self.commits.latest().parts, highest_ids=dict.fromkeys(FACTS, 0), note="create tables")


def import_landed(spark: SparkSession, data_dir: str, root: str) -> MuseumStore:
    """Create a store holding the landed museum tables as they are.

    Exhibitions keep their raw seed columns (names instead of ids), because
    the feed resolves sites against them as given.
    """
    store = MuseumStore(spark, root, exhibition_schema=schemas.EXHIBITION_SEED)
    for name in DIMENSIONS:
        store.write_dimension(name, read_table(spark, data_dir, name))
    landed = {kind: read_table(spark, data_dir, table) for kind, (table, _, _) in FACT_TABLES.items()}
    store.commit(
        add=[p for kind, rows in landed.items() for p in store.write_parts(FACT_TABLES[kind][0], rows)],
        highest_ids={FACT_TABLES[kind][0]: keys.max_id(rows, FACT_TABLES[kind][1]) for kind, rows in landed.items()},
        note="landed tables",
    )
    return store


def _check_lookups(tables: dict) -> None:
    """Refuse lookup rows that break NOT NULL, blank, length or UNIQUE rules."""
    lookups = {n: tables[n] for n in ("floors", "departments", "request_types", "rating_levels")}
    broken_columns = constraints.check_columns(lookups).limit(1).collect()
    unique_rules = [u for u in constraints.UNIQUE_KEYS if u[0] in lookups]
    repeated = []
    for table, name, cols in unique_rules:
        if lookups[table].groupBy(*cols).count().where("count > 1").limit(1).count():
            repeated.append(name)
    if broken_columns or repeated:
        raise ValueError(f"lookup tables break their constraints: {broken_columns} {repeated}")


def setup_museum_store(spark: SparkSession, data_dir: str, root: str,
                       as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Create the typed tables and seed them; return the exhibitions stored.

    Lookups are copied with their ids after their constraints are checked.
    Raw exhibition rows are resolved to floor and department ids and stored
    only when they meet every constraint; the others go to
    ``exhibition_rejects`` with the rules they break. Fact tables start empty.
    """
    store = MuseumStore(spark, root)
    store.create_tables()
    raw = {n: read_table(spark, data_dir, n) for n in DIMENSIONS}
    _check_lookups(raw)
    for name in ("floors", "departments", "request_types", "rating_levels"):
        store.write_dimension(name, raw[name])
    assessed = materialize(constraints.exhibition_rejections(
        raw["exhibitions"], bounded_broadcast(raw["floors"]), bounded_broadcast(raw["departments"]), as_of=as_of
    ))
    store.write_dimension("exhibitions", assessed.where(F.size("broken") == 0))
    assessed.where(F.size("broken") > 0).select(*schemas.EXHIBITION_SEED.fieldNames(), "broken").coalesce(1).write.mode(
        "overwrite"
    ).parquet(store.path("exhibition_rejects"))
    return store.read("exhibitions")


def seed_dimensions(spark: SparkSession, data_dir: str, root: str,
                    as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Write the five typed dimension tables; return table_name and row_count for each."""
    setup_museum_store(spark, data_dir, root, as_of=as_of)
    store = MuseumStore(spark, root)
    counts = [(name, store.row_count(name)) for name in DIMENSIONS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def reset_facts(store: MuseumStore) -> DataFrame:
    """Empty both fact tables (ids restart at 1); return row counts of every table."""
    state = store.commits.latest()
    store.commit(drop=[p for name in FACTS for p in state.of(name)], highest_ids=dict.fromkeys(FACTS, 0), note="reset facts")
    counts = [(name, store.row_count(name)) for name in (*FACTS, *DIMENSIONS)]
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def stage_facts(store: MuseumStore, facts: DataFrame, kind: str) -> tuple[DataFrame, list[Part], dict[str, int]]:
    """Write one kind's new facts to new folders: the rows with their ids, their parts and the highest id then.

    ``facts`` has time_at, exhibition_id and button_id (distinct). Facts with a
    null time are refused (logged, never stored). Stored keys of the batch's
    days are skipped. The numbered rows are checkpointed before they are
    written, so a retried task writes exactly the same rows.
    """
    table, id_col, button_col = FACT_TABLES[kind]
    days = days_of(facts)
    if None in days:
        log.warning("%s: refused %d facts without a time", table, facts.where(F.col("time_at").isNull()).count())
    timed = facts.where(F.col("time_at").isNotNull())
    state = store.commits.latest()
    start = state.highest_ids.get(table, 0)
    if not days:
        return store.spark.createDataFrame([], store.schemas[table]), [], {table: start}
    fresh = keys.new_rows_only(timed, store.read_parts(table, state.of(table, set(days))), "button_id", button_col)
    numbered = materialize(keys.assign_surrogate_keys(
        fresh.select("time_at", "exhibition_id", F.col("button_id").alias(button_col)),
        ["time_at", "exhibition_id", button_col], id_col, start,
    ))
    parts = store.write_parts(table, numbered)
    return numbered, parts, {table: start + sum(p.rows for p in parts)}


def load_ratings(store: MuseumStore, rating_facts: DataFrame) -> DataFrame:
    """Append new (time_at, exhibition_id, rating_id) facts; returns the appended rows."""
    appended, parts, highest = stage_facts(store, rating_facts.withColumnRenamed("rating_id", "button_id"), "rating")
    store.commit(parts, highest_ids=highest, note="load ratings")
    return appended


def load_requests(store: MuseumStore, request_facts: DataFrame) -> DataFrame:
    """Append new (time_at, exhibition_id, request_id) facts; returns the appended rows."""
    appended, parts, highest = stage_facts(store, request_facts.withColumnRenamed("request_id", "button_id"), "request")
    store.commit(parts, highest_ids=highest, note="load requests")
    return appended


def appended_as_facts(appended: DataFrame, kind: str) -> DataFrame:
    _, id_col, button_col = FACT_TABLES[kind]
    return appended.select(
        F.lit(kind).alias("fact_kind"), "time_at", "exhibition_id",
        F.col(button_col).alias("button_id"), F.col(id_col).alias("surrogate_id"),
    )


def load_facts(store: MuseumStore, facts: DataFrame, after_append=None, note: str | None = None,
               add: Iterable[Part] = (), drop: Iterable[Part] = ()) -> DataFrame:
    """Load a batch's facts (fact_kind, time_at, exhibition_id, button_id) into both fact tables with one commit.

    Returns the appended rows with fact_kind and surrogate_id. ``after_append``,
    if given, is called with the kind after each table's rows are written, before
    the commit. ``add`` and ``drop`` are further parts that change with it.
    """
    appended, parts, highest = [], list(add), {}
    for kind in config.FACT_KINDS:
        part = facts.where(F.col("fact_kind") == kind).select("time_at", "exhibition_id", "button_id")
        rows, written, top = stage_facts(store, part, kind)
        appended.append(appended_as_facts(rows, kind))
        parts += written
        highest |= top
        if after_append is not None:
            after_append(kind)
    drop = list(drop)
    if parts or drop or note:
        store.commit(parts, drop, highest, note)
    return appended[0].unionByName(appended[1])


def stage_rejects(store: MuseumStore, rejected: DataFrame) -> list[Part]:
    """Write the records (with reject_reason) that the quarantine doesn't hold yet to new folders."""
    columns = schemas.QUARANTINE.fieldNames()
    known = store.read_days("quarantine", days_of(rejected, "broker_ts")).select("msg_id")
    fresh = rejected.select(*columns).dropDuplicates(["msg_id"]).join(known, "msg_id", "left_anti")
    return store.write_parts("quarantine", fresh)


def stage_batch(store: MuseumStore, rating_facts: DataFrame) -> DataFrame:
    """Write a batch's rating facts to a fresh staging table, read them back, drop the table.

    Every call has a staging table of its own under the shared checkpoint
    folder, so concurrent batches never meet. The
    rows read back are checkpointed before the table is dropped; the stored
    fact tables do not change.
    """
    spark = store.spark
    name = f"museflow_stage_{uuid.uuid4().hex}"
    rating_facts.select("time_at", "exhibition_id", "rating_id").write.option(
        "path", fresh_folder(spark, "stage")).saveAsTable(name)
    try:
        staged = materialize(spark.table(name))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return staged


def stage_deletes(store: MuseumStore, facts: DataFrame) -> tuple[list[Part], list[Part]]:
    """Rewrite the days that hold ``facts`` (keys with fact_kind) without them: parts to add and to drop."""
    state, add, drop = store.commits.latest(), [], []
    for kind, (table, _, button_col) in FACT_TABLES.items():
        gone = facts.where(F.col("fact_kind") == kind).select("time_at", "exhibition_id", F.col("button_id").alias(button_col))
        candidates = state.of(table, set(days_of(gone)))
        stored = store.read_parts(table, candidates)
        old = [p for p in candidates if p.day in set(days_of(stored.join(gone, gone.columns, "left_semi")))] if candidates else []
        if old:
            add += store.write_parts(table, store.read_parts(table, old).join(gone, gone.columns, "left_anti"))
            drop += old
    return add, drop


def repair_fact_duplicates(store: MuseumStore) -> DataFrame:
    """Keep, per natural key with a time, only the row with the smallest id.

    Repeated keys are found with a hash aggregation; only the days holding one
    are read again and rewritten, in both tables with one commit. Rows without
    a time are all kept. Returns the rows of both tables after the repair.
    """
    state, add, drop = store.commits.latest(), [], []
    for table, id_col, button_col in FACT_TABLES.values():
        key = ["time_at", "exhibition_id", button_col]
        timed = store.read(table, state).where(F.col("time_at").isNotNull())
        days = days_of(timed.groupBy(*key).count().where(F.col("count") > 1))
        if days:
            old = state.of(table, set(days))
            kept = store.read_parts(table, old).groupBy(*key).agg(F.min(id_col).alias(id_col))
            add += store.write_parts(table, kept)
            drop += old
    if drop:
        store.commit(add, drop, note="repair duplicates")
    parts = [appended_as_facts(store.read(table), kind) for kind, (table, _, _) in FACT_TABLES.items()]
    return parts[0].unionByName(parts[1]).select("fact_kind", "surrogate_id", "time_at", "exhibition_id", "button_id")


def compact_facts(store: MuseumStore, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of each day, in both fact tables with one commit (see ``DailyTables.stage_merge``).

    Returns fact_kind, day, rows and files for every day (null: rows without a time).
    """
    state = store.commits.latest()
    merged = [store.stage_merge(table, state.of(table), target_bytes) for table in FACTS]
    add, drop = ([p for pair in merged for p in pair[k]] for k in (0, 1))
    if drop:
        store.commit(add, drop, note="compact")
    return fact_files(store)


def fact_files(store: MuseumStore) -> DataFrame:
    """Rows and data files of both fact tables by day, as the latest commit has them."""
    state = store.commits.latest()
    parts = [(kind, p.day, p.rows, p.files) for kind, (table, _, _) in FACT_TABLES.items() for p in state.of(table)]
    listed = store.spark.createDataFrame(parts, "fact_kind string, day date, rows bigint, files bigint")
    return listed.groupBy("fact_kind", "day").agg(F.sum("rows").alias("rows"), F.sum("files").alias("files"))


def export_facts_by_day(store: MuseumStore, out_dir: str) -> DataFrame:
    """Write both fact tables to ``out_dir`` partitioned by fact_kind and UTC day.

    Only the partitions written are replaced. Returns rows per written
    partition, read back from the export.
    """
    parts = [
        appended_as_facts(store.read(FACT_TABLES[k][0]), k).withColumn("day", utc_date(F.col("time_at")))
        for k in config.FACT_KINDS
    ]
    both = parts[0].unionByName(parts[1])
    (
        both.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("fact_kind", "day").parquet(out_dir)
    )
    written = store.spark.read.schema(
        "surrogate_id bigint, time_at timestamp, exhibition_id int, button_id int, fact_kind string, day date"
    ).parquet(out_dir)
    return written.groupBy("fact_kind", "day").agg(F.count(F.lit(1)).alias("rows"))


def daily_rating_summary(ratings: DataFrame, rating_levels: DataFrame) -> DataFrame:
    """(day, exhibition_id, rating_value, presses) over distinct keys with a time."""
    keyed = ratings.where(F.col("time_at").isNotNull()).select("time_at", "exhibition_id", "rating_id").distinct()
    valued = keyed.join(rating_levels.select("rating_id", "rating_value"), "rating_id", "inner")
    return valued.groupBy(utc_date(F.col("time_at")).alias("day"), "exhibition_id", "rating_value").agg(
        F.count(F.lit(1)).alias("presses")
    )


def upsert_daily_rating_summary(store: MuseumStore, summary_path: str, appended_ratings: DataFrame) -> DataFrame:
    """Recompute the summary rows of the days touched by ``appended_ratings`` and replace those days.

    The summary is partitioned by day; a day is recomputed from the stored
    ratings of that day only, so merging the same batch twice changes nothing.
    """
    days = days_of(appended_ratings)
    levels = bounded_broadcast(store.read("rating_levels"))
    fresh = materialize(daily_rating_summary(store.read_days("exhibition_ratings", days), levels))
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summary_path)
    return read_summary(store.spark, summary_path)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.schema("exhibition_id int, rating_value int, presses bigint, day date").parquet(
        summary_path
    ).select("day", "exhibition_id", "rating_value", "presses")


def write_summary(store: MuseumStore, summary_path: str) -> None:
    """Compute the whole daily summary from the stored ratings."""
    levels = bounded_broadcast(store.read("rating_levels"))
    daily_rating_summary(store.read("exhibition_ratings"), levels).write.mode("overwrite").partitionBy(
        "day"
    ).parquet(summary_path)
