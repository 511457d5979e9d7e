"""Constraint checks over the museum tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from museflow import config
from museflow.operators import constraints
from museflow.sources.tables import bounded_broadcast, read_table

MUSEUM_TABLES = (
    "exhibitions", "floors", "departments", "request_types", "rating_levels",
    "exhibition_ratings", "exhibition_requests",
)
DIMENSION_TABLES = ("exhibitions", "floors", "departments", "request_types", "rating_levels")


def museum_tables(spark: SparkSession, data_dir: str) -> dict:
    """Every museum table by name; dimensions are size-checked for broadcast."""
    tables = {name: read_table(spark, data_dir, name) for name in MUSEUM_TABLES}
    for name in DIMENSION_TABLES:
        tables[name] = bounded_broadcast(tables[name])
    return tables


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required values that are missing, blank or too long: table_name, row_key, column_name, violation."""
    return constraints.check_columns(museum_tables(spark, data_dir))


def check_time_bounds(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Exhibitions opening in the future and facts timed more than five minutes ahead."""
    return constraints.check_time_bounds(museum_tables(spark, data_dir), as_of=as_of)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null references without a parent row, for the six references."""
    return constraints.check_foreign_keys(museum_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing a non-null primary or unique key with another row."""
    return constraints.check_unique(museum_tables(spark, data_dir))


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exhibition floor and department names replaced by their ids."""
    t = museum_tables(spark, data_dir)
    resolved = constraints.resolve_dimension_keys(t["exhibitions"], t["floors"], t["departments"])
    return resolved.select("exhibition_id", "floor_id", "department_id")


def scan_table(spark: SparkSession, data_dir: str, name: str = "exhibitions") -> DataFrame:
    """A whole museum table by name, with its declared columns."""
    return read_table(spark, data_dir, name)
