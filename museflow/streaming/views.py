"""Live views over the kiosk record stream.

* ``enriched_events``: stateless validation and stream-static lookups;
* ``OnceTable``: keeps each record, event or fact once however late or often it
  arrives, by anti-joining every micro-batch with the same days of the table;
* ``UnseenFacts`` passes new facts on to ``RunningCounts`` and ``WindowCounts``;
* ``UrgentAlerts``: one alert per urgent request.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from museflow import config, schemas
from museflow.functions.event_time import utc_hour_start
from museflow.operators import transform, validate
from museflow.plans.daily_tables import DailyTables, Part, days_of
from museflow.session import materialize
from museflow.sources.tables import spread

FACT_KEY = list(transform.FACT_KEY)
FACT_TABLE_SCHEMA = T.StructType([
    T.StructField("fact_kind", T.StringType()),
    T.StructField("time_at", T.TimestampType()),
    T.StructField("exhibition_id", T.IntegerType()),
    T.StructField("button_id", T.IntegerType()),
])


def resolved_events(records: DataFrame, dims, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Valid events resolved to exhibition and button (one row per record), stateless."""
    events = validate.valid_events(records, as_of=as_of, distinct=False)
    return transform.resolve_buttons(events, dims.exhibitions, dims.rating_levels, dims.request_types)


def enriched_events(records: DataFrame, dims, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """msg_id, time_at, exhibition_id, exhibition_name, fact_kind, button_id, button_description."""
    return resolved_events(records, dims, as_of).select(
        "msg_id", "time_at", "exhibition_id", "exhibition_name", "fact_kind", "button_id", "button_description"
    )


class OnceTable:
    """A table that micro-batches append to, holding each key once however late or often it arrives.

    A batch is compared with the same UTC days of all other batches and opens no
    other folder: there is no lateness bound, no order in which records must
    arrive, and no state in memory. A replayed batch finds the same rows new
    again and replaces only what it stored before.
    """

    def __init__(self, path: str, schema: T.StructType, key: list[str], time: str):
        self.path = path
        self.schema = schema
        self.key = key
        self.time = time
        self._tables = None

    def start(self, spark: SparkSession) -> None:
        """Open the table; one that exists keeps its rows."""
        self._tables = DailyTables(spark, self.path, {"rows": self.schema}, {"rows": self.time})

    def read(self, spark: SparkSession) -> DataFrame:
        return self._tables.read_parts("rows", self._tables.commits.latest().of("rows"))

    def _of_batch(self, part: Part, batch_id: int) -> bool:
        return f"/batch{batch_id}-" in part.path

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's rows whose key no other batch holds; returns them, checkpointed.

        ``rows`` is computed once; its distinct rows are kept while they are compared.
        """
        state = self._tables.commits.latest()
        own = [p for p in state.parts if self._of_batch(p, batch_id)]
        distinct = rows.select(*self.schema.fieldNames()).dropDuplicates(self.key).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            others = [p for p in state.of("rows", set(days_of(distinct, self.time))) if p not in own]
            known = self._tables.read_parts("rows", others).select(*(F.col(c).alias(f"_{c}") for c in self.key))
            fresh = materialize(distinct.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.key], "left_anti"))
        finally:
            distinct.unpersist()
        self._tables.commit(self._tables.write_parts("rows", fresh, f"batch{batch_id}"), own)
        return fresh

    def merge(self, target_bytes: int = 128 << 20) -> None:
        """Merge the small files of finished batches, between batches or while the stream is stopped.

        The newest batch stays apart, because it may yet be replayed.
        """
        state = self._tables.commits.latest()
        batches = [int(p.path.split("/batch")[-1].split("-")[0]) for p in state.parts if "/batch" in p.path.removeprefix(self.path)]
        finished = [p for p in state.parts if not self._of_batch(p, max(batches, default=-1))]
        add, drop = self._tables.stage_merge("rows", finished, target_bytes)
        if drop:
            self._tables.commit(add, drop, note="merge")


def distinct_records(path: str) -> OnceTable:
    """Raw records, each msg_id once: copies of a record share their broker time."""
    return OnceTable(path, schemas.RECORD_SCHEMA, ["msg_id"], "broker_ts")


def distinct_enriched_events(path: str) -> OnceTable:
    """``enriched_events``, each msg_id once."""
    schema = T.StructType.fromDDL(
        "msg_id bigint, time_at timestamp, exhibition_id int, exhibition_name string, fact_kind string, "
        "button_id int, button_description string"
    )
    return OnceTable(path, schema, ["msg_id"], "time_at")


class UnseenFacts:
    """foreachBatch step: keep the batch's facts that no earlier batch had, and pass them on.

    ``then(new_facts, batch_id)`` gets them after they are stored; if the job
    stops in between, the replayed batch passes the same facts again.
    """

    def __init__(self, dims, seen_path: str, as_of=config.DEFAULT_AS_OF, then=None):
        self.dims = dims
        self.seen = OnceTable(seen_path, FACT_TABLE_SCHEMA, FACT_KEY, "time_at")
        self.as_of = as_of
        self.then = then

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        facts = transform.transform_events(
            validate.valid_events(spread(batch_df), as_of=self.as_of, distinct=False),
            self.dims.exhibitions, self.dims.rating_levels, self.dims.request_types,
        )
        fresh = self.seen.add(facts, batch_id)
        if self.then is not None:
            self.then(fresh, batch_id)


class RunningCounts:
    """Totals of newly seen facts per (exhibition_id, fact_kind, button_id).

    Each batch writes its own increments, which a replay of the batch
    rewrites; reading adds them up.
    """

    KEY = ["exhibition_id", "fact_kind", "button_id"]
    SCHEMA = "exhibition_id int, fact_kind string, button_id int, facts bigint"
    TOTAL = "facts"

    def __init__(self, path: str):
        self.path = path

    def start(self, spark: SparkSession) -> None:
        spark.createDataFrame([], self.SCHEMA).write.mode("ignore").parquet(f"{self.path}/batch_id=-1")

    def keyed(self, new_facts: DataFrame) -> DataFrame:
        return new_facts

    def __call__(self, new_facts: DataFrame, batch_id: int) -> None:
        increments = self.keyed(new_facts).groupBy(*self.KEY).agg(F.count(F.lit(1)).alias(self.TOTAL))
        increments.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        increments = spark.read.schema(self.SCHEMA).parquet(self.path)
        return increments.groupBy(*self.KEY).agg(F.sum(self.TOTAL).alias(self.TOTAL))


class WindowCounts(RunningCounts):
    """Distinct rating presses per UTC hour, exhibition and rating value, late ones included."""

    KEY = ["window_start", "exhibition_id", "rating_value"]
    SCHEMA = "window_start timestamp, exhibition_id int, rating_value int, presses bigint"
    TOTAL = "presses"

    def __init__(self, path: str, dims):
        super().__init__(path)
        self.values = dims.rating_levels.select(F.col("rating_id").alias("button_id"), "rating_value")

    def keyed(self, new_facts: DataFrame) -> DataFrame:
        ratings = new_facts.where(F.col("fact_kind") == "rating").join(self.values, "button_id")
        return ratings.withColumn("window_start", utc_hour_start(F.col("time_at")))


class UrgentAlerts:
    """Keeps one alert per urgent help request (time_at, exhibition_id) with its first record.

    Each batch writes the alerts of its own records, which a replay of the
    batch rewrites; reading folds them into one per request.
    """

    SCHEMA = "time_at timestamp, exhibition_id int, exhibition_name string, floor_name string, first_msg_id bigint"

    def __init__(self, dims, alerts_path: str, as_of=config.DEFAULT_AS_OF, urgent_value: int = 1):
        self.dims = dims
        self.alerts_path = alerts_path
        self.as_of = as_of
        self.urgent_value = urgent_value

    def start(self, spark: SparkSession) -> None:
        """Create the alerts table unless it exists."""
        spark.createDataFrame([], self.SCHEMA).write.mode("ignore").parquet(f"{self.alerts_path}/batch_id=-1")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = resolved_events(spread(batch_df), self.dims, self.as_of).where(F.col("fact_kind") == "request")
        urgent_ids = self.dims.request_types.where(F.col("request_value") == self.urgent_value).select(
            F.col("request_id").alias("button_id")
        )
        names = self.dims.exhibitions.select("exhibition_id", "floor_name")
        alerts = requests.join(urgent_ids, "button_id", "left_semi").groupBy("time_at", "exhibition_id", "exhibition_name").agg(
            F.min("msg_id").alias("first_msg_id")).join(names, "exhibition_id", "left")
        alerts.select(*(f.split()[0] for f in self.SCHEMA.split(", "))).write.mode("overwrite").parquet(
            f"{self.alerts_path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One alert per urgent request over all batches."""
        alerts = spark.read.schema(self.SCHEMA).parquet(self.alerts_path)
        first = F.min(F.struct("first_msg_id", "exhibition_name", "floor_name")).alias("first")
        return alerts.groupBy("time_at", "exhibition_id").agg(first).select(
            "time_at", "exhibition_id", "first.exhibition_name", "first.floor_name", "first.first_msg_id")
