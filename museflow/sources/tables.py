"""Batch readers for the landed kiosk records and the museum tables.

Tables live in a data folder as ``<folder>/<name>.parquet`` (a file or a folder
of part files). Every read declares the table's schema, so an empty table still
has its columns and a changed file type fails loudly instead of drifting.
"""

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from museflow import schemas

# A dimension is broadcast only while it holds at most this many rows.
DIMENSION_BROADCAST_ROWS = 1_000_000
# About as many records as one task should parse.
TASK_RECORDS = 250_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A whole table with its declared columns and types, rows unchanged."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, data_dir: str, name: str = "exhibitions") -> DataFrame:
    """Read a museum table by its exact name; an empty table gives columns, no rows."""
    return read_table(spark, data_dir, name)


def spread(records: DataFrame) -> DataFrame:
    """Deal records out anew if a scan would leave some tasks with far more than a fair share.

    Parsing payloads takes much CPU time for few bytes, and a file written as one
    row group is read by one task, however many splits it has. A fair share is
    ``TASK_RECORDS``, or what keeps every core busy if that is less, so tasks grow
    in number and not in length. The count reads no column of a Parquet table.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    held = records.groupBy(F.spark_partition_id().alias("task")).count().agg(F.sum("count"), F.max("count")).first()
    total, largest = held[0] or 0, held[1] or 0
    fair = min(TASK_RECORDS, ceil(total / cores))
    return records.repartition(ceil(total / fair), "msg_id") if largest > 2 * fair else records


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed kiosk records, spread over the cluster's cores."""
    return spread(read_table(spark, data_dir, "kiosk_messages"))


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast once its row count is known to be small.

    The count runs on the lookup table only. Above the bound the table is
    returned unmarked and the planner chooses a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Dimensions:
    """The lookup tables of one data folder, each size-checked on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _lookup(self, name: str) -> DataFrame:
        return bounded_broadcast(read_table(self.spark, self.data_dir, name))

    @cached_property
    def exhibitions(self) -> DataFrame:
        return self._lookup("exhibitions")

    @cached_property
    def floors(self) -> DataFrame:
        return self._lookup("floors")

    @cached_property
    def departments(self) -> DataFrame:
        return self._lookup("departments")

    @cached_property
    def rating_levels(self) -> DataFrame:
        return self._lookup("rating_levels")

    @cached_property
    def request_types(self) -> DataFrame:
        return self._lookup("request_types")
