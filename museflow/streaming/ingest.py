"""Continuous ingest: every micro-batch of records is validated, transformed and loaded.

The stream's sink is ``foreachBatch``: each batch runs the same insert-if-absent
load as the batch job. Spark records the batch's offsets in the checkpoint only
after the function returns, that is after the commit of both appends; a batch interrupted
part-way is replayed on restart, and the anti-join against stored keys makes
the replay store nothing twice.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from museflow import config
from museflow.plans.ingest import StoreDimensions, ingest_records
from museflow.plans.store import FACT_TABLES, MuseumStore
from museflow.session import materialize
from museflow.sources.tables import bounded_broadcast, spread

log = logging.getLogger(__name__)

BATCH_LOG_SCHEMA = "batch_id bigint, received bigint, valid bigint, lost bigint, severity string"


class SnapshotDimensions:
    """Lookup tables read once when the stream starts, checkpointed as a snapshot.

    ``source`` is any object with exhibitions, rating_levels and
    request_types DataFrames (already size-checked for broadcast).
    """

    def __init__(self, source):
        self.exhibitions = bounded_broadcast(materialize(source.exhibitions))
        self.rating_levels = bounded_broadcast(materialize(source.rating_levels))
        self.request_types = bounded_broadcast(materialize(source.request_types))


class NonEmptyBatches:
    """foreachBatch adapter: call ``fn(batch_df, batch_id)`` for non-empty batches only."""

    def __init__(self, fn):
        self.fn = fn

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        self.fn(batch_df, batch_id)


class KioskIngest:
    """The per-batch ingest step, for use with ``foreachBatch``."""

    def __init__(self, store: MuseumStore, dims, as_of=config.DEFAULT_AS_OF, after_append=None,
                 batch_log: str | None = None, quarantine: bool = False):
        self.store = store
        self.dims = dims
        self.as_of = as_of
        self.after_append = after_append
        self.batch_log = batch_log
        self.quarantine = quarantine

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        after = None
        if self.after_append is not None:
            def after(kind):
                self.after_append(batch_id, kind)
        stats = {}
        ingest_records(
            self.store, spread(batch_df), as_of=self.as_of, dims=self.dims, after_append=after,
            label=f"batch {batch_id}", report=stats.update, quarantine=self.quarantine,
        )
        if self.batch_log is not None and stats:
            entry = self.store.spark.createDataFrame(
                [(batch_id, stats["received"], stats["valid"], stats["lost"], stats["severity"])], BATCH_LOG_SCHEMA
            )
            # Keyed by batch id: a replayed batch rewrites its own entry only.
            entry.write.mode("overwrite").parquet(f"{self.batch_log}/batch_id={batch_id}")


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """The per-batch log of a streaming ingest: batch_id, received, valid, lost, severity."""
    return spark.read.schema(BATCH_LOG_SCHEMA).parquet(path)


def start_ingest(records: DataFrame, store: MuseumStore, checkpoint: str, trigger: dict | None = None,
                 as_of=config.DEFAULT_AS_OF, after_append=None, batch_log: str | None = None,
                 quarantine: bool = False) -> StreamingQuery:
    """Start the continuous ingest of a record stream into ``store``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every
    5 seconds). Dimensions are read once, now. With ``quarantine``, the store's
    quarantine keeps every rejected record once, with its reason.
    """
    ingest = KioskIngest(store, SnapshotDimensions(StoreDimensions(store)), as_of, after_append, batch_log, quarantine)
    writer = (
        records.writeStream
        .foreachBatch(NonEmptyBatches(ingest))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": config.STREAM_TRIGGER}))
    )
    return writer.start()


def id_marks(store: MuseumStore) -> dict:
    """Largest surrogate id given so far per fact kind (0 for an empty table)."""
    highest = store.commits.latest().highest_ids
    return {kind: highest.get(table, 0) for kind, (table, _, _) in FACT_TABLES.items()}


def appended_since(store: MuseumStore, marks: dict) -> DataFrame:
    """Facts stored with an id above ``marks``: what loads appended since the marks were taken."""
    parts = []
    for kind, (table, id_col, button_col) in FACT_TABLES.items():
        parts.append(store.read(table).where(F.col(id_col) > marks[kind]).select(
            F.lit(kind).alias("fact_kind"), "time_at", "exhibition_id",
            F.col(button_col).alias("button_id"), F.col(id_col).alias("surrogate_id"),
        ))
    return parts[0].unionByName(parts[1])


def run_until_caught_up(records: DataFrame, store: MuseumStore, checkpoint: str,
                        as_of=config.DEFAULT_AS_OF, after_append=None, batch_log: str | None = None,
                        quarantine: bool = False) -> None:
    """Process every record available now, then stop (``availableNow`` trigger)."""
    query = start_ingest(records, store, checkpoint, {"availableNow": True}, as_of, after_append, batch_log, quarantine)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
