"""Tables in folders by job and day, and the commits that say which folders count.

Data files are never changed. A job writes its rows to new folders, which
nobody reads yet, and then adds one small commit record that lists the folders
of every table. So readers see all of a job's changes, in all tables, or none;
a job that stops before its commit leaves nothing behind that counts; and every
earlier commit can still be read.

A store has one writer at a time. Commits are numbered from 0.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from museflow.functions.event_time import utc_date

RECORD = (
    "version bigint, note string, highest_ids map<string, bigint>, "
    "parts array<struct<table: string, day: date, path: string, rows: bigint, files: bigint, bytes: bigint>>"
)


@dataclass(frozen=True)
class Part:
    """The rows of one table and day (None: rows without a time) that one job wrote."""

    table: str
    day: date | None
    path: str
    rows: int
    files: int
    bytes: int


@dataclass(frozen=True)
class Commit:
    """State of all tables after one job."""

    version: int = -1
    note: str | None = None
    highest_ids: dict[str, int] = field(default_factory=dict)
    parts: tuple[Part, ...] = ()

    def of(self, table: str, days: set | None = None) -> list[Part]:
        """The parts of a table, of the given ``days`` only if there are any given."""
        return [p for p in self.parts if p.table == table and (days is None or p.day in days)]

    def rows(self, table: str) -> int:
        return sum(p.rows for p in self.of(table))

    def changed(self, add: Iterable[Part] = (), drop: Iterable[Part] = (), highest_ids: dict | None = None,
                note: str | None = None) -> "Commit":
        """The next state: parts dropped and added, highest ids updated."""
        dropped = set(drop)
        parts = tuple(p for p in self.parts if p not in dropped) + tuple(add)
        return replace(self, version=self.version + 1, note=note, parts=parts, highest_ids=self.highest_ids | (highest_ids or {}))


class Commits:
    """The commit records under one folder, a folder each, so that one can be found without listing all."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last = Commit()

    def at(self, version: int) -> Commit | None:
        """A commit by number; None if there is none."""
        try:
            row = self.spark.read.schema(RECORD).parquet(f"{self.path}/{version}").first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if row is None:  # a writer stopped before its record was complete
            return None
        parts = tuple(Part(*p) for p in row["parts"])
        return Commit(row["version"], row["note"], dict(row["highest_ids"]), parts)

    def latest(self) -> Commit:
        """The newest commit. The search starts at the newest one known here and doubles its steps."""
        step = 1
        while found := self.at(self._last.version + step):
            self._last, step = found, 2 * step
        while step > 1:
            step //= 2
            self._last = self.at(self._last.version + step) or self._last
        return self._last

    def add(self, commit: Commit) -> Commit:
        """Make ``commit``, which follows the latest one, the current state."""
        record = (commit.version, commit.note, commit.highest_ids,
                  [(p.table, p.day, p.path, p.rows, p.files, p.bytes) for p in commit.parts])
        # One row in one file, moved into place whole.
        self.spark.createDataFrame([record], RECORD).coalesce(1).write.mode("append").parquet(f"{self.path}/{commit.version}")
        self._last = commit
        return commit


class DailyTables:
    """Tables under one root folder that jobs append to and rewrite by UTC day.

    ``times`` names each daily table and the column that its days are taken from.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType], times: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.times = times
        self.commits = Commits(spark, f"{self.root}/commits")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_parts(self, name: str, parts: list[Part]) -> DataFrame:
        """The rows of some parts of a table; no other folder is opened."""
        if not parts:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*(p.path for p in parts))

    def read_days(self, name: str, days: Iterable[date | None]) -> DataFrame:
        """The rows of a table on the given UTC days."""
        return self.read_parts(name, self.commits.latest().of(name, set(days)))

    def write_parts(self, name: str, df: DataFrame, label: str = "job") -> list[Part]:
        """Write rows of a table to a new folder; they count once the parts returned are committed."""
        dated = df.select(*self.schemas[name].fieldNames(), utc_date(F.col(self.times[name])).alias("day"))
        # Ranges of time give each task few day folders to write.
        return self._write_dated(name, dated.repartitionByRange("day", self.times[name]), label)

    def _write_dated(self, name: str, dated: DataFrame, label: str) -> list[Part]:
        folder = f"{self.path(name)}/{label}-{uuid.uuid4().hex}"
        dated.write.partitionBy("day").parquet(folder)
        # Row counts come from the files' footers: no column is read.
        files = self.spark.read.schema("day date").parquet(folder).groupBy(
            "day", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).count()
        days = files.groupBy("day").agg(F.sum("count").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        return [Part(name, r["day"], f"{folder}/day={r['day'] or '__HIVE_DEFAULT_PARTITION__'}", r["rows"], r["files"], r["bytes"])
                for r in days.collect()]  # one row per calendar day

    def commit(self, add: Iterable[Part] = (), drop: Iterable[Part] = (), highest_ids: dict | None = None,
               note: str | None = None) -> Commit:
        """Make written parts count, and others no longer, for all readers at once."""
        return self.commits.add(self.commits.latest().changed(add, drop, highest_ids, note))

    def stage_merge(self, name: str, parts: list[Part], target_bytes: int) -> tuple[list[Part], list[Part]]:
        """Write each day's small files as one, or as one per ``target_bytes`` of a larger day.

        Only days with more files than that are rewritten; their rows don't
        change. Returns the parts to add and to drop.
        """
        plan, drop, tasks, filled = [], [], 0, 0
        share = min(target_bytes, sum(p.bytes for p in parts) // self.spark.sparkContext.defaultParallelism)
        for day in sorted({p.day for p in parts}, key=str):
            old = [p for p in parts if p.day == day]
            size = sum(p.bytes for p in old)
            pieces = max(1, -(-size // target_bytes))
            if sum(p.files for p in old) <= pieces:
                continue
            drop += old
            if filled and filled + size > share:  # small days share a task, each with a file of its own
                tasks, filled = tasks + 1, 0
            plan.append((day, tasks, pieces))
            tasks, filled = (tasks + pieces, 0) if pieces > 1 else (tasks, filled + size)
        if not plan:
            return [], []
        tasks_of = F.broadcast(self.spark.createDataFrame(plan, "_day date, _task int, _pieces int"))  # a row per day
        rows = self.read_parts(name, drop).withColumn("day", utc_date(F.col(self.times[name])))
        piece = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in self.schemas[name].fieldNames())), F.col("_pieces"))
        placed = rows.join(tasks_of, F.col("day").eqNullSafe(F.col("_day"))).withColumn("_task", (F.col("_task") + piece).cast("int"))
        return self._write_dated(name, placed.repartitionById(tasks + 1, "_task").drop("_day", "_task", "_pieces"), "merged"), drop


def days_of(rows: DataFrame, time: str = "time_at") -> list[date | None]:
    """The UTC days of some rows: at most one value per calendar day, and None for rows without a time."""
    return [r["day"] for r in rows.select(utc_date(F.col(time)).alias("day")).distinct().collect()]
