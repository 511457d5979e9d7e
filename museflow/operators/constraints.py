"""Table constraints of the museum store, checked as table-wide queries.

Parquet tables enforce neither NOT NULL, CHECK, UNIQUE nor FOREIGN KEY, so each
rule is a query returning the offending rows; a load refuses to write while any
exist. Each check scans a table once; fact tables are only ever joined against
broadcast dimensions or grouped on their own keys.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from museflow import config

# Required values (column -> rules), per table. Rules: 'null', 'blank' and a
# maximum length in characters. These mirror the declared DDL of the store.
COLUMN_RULES = {
    "exhibitions": [
        ("exhibition_name", ("null", "blank"), 50),
        ("floor_name", ("null",), None),
        ("exhibition_start_date", ("null",), None),
        ("description", ("blank",), None),
        ("public_id", ("null", "blank"), 10),
    ],
    "floors": [("floor_name", ("null", "blank"), 10)],
    "departments": [("department_name", ("null", "blank"), 30)],
    "request_types": [
        ("request_value", ("null",), None),
        ("description", ("null", "blank"), 15),
    ],
    "rating_levels": [
        ("rating_value", ("null",), None),
        ("description", ("null", "blank"), 15),
    ],
    "exhibition_ratings": [("exhibition_id", ("null",), None), ("rating_id", ("null",), None)],
    "exhibition_requests": [("exhibition_id", ("null",), None), ("request_id", ("null",), None)],
}

# Primary and unique keys: (table, constraint name, key columns).
UNIQUE_KEYS = [
    ("exhibitions", "exhibitions_pk", ("exhibition_id",)),
    ("exhibitions", "exhibitions_public_id", ("public_id",)),
    ("floors", "floors_name", ("floor_name",)),
    ("departments", "departments_name", ("department_name",)),
    ("request_types", "request_types_value", ("request_value",)),
    ("request_types", "request_types_description", ("description",)),
    ("rating_levels", "rating_levels_value", ("rating_value",)),
    ("rating_levels", "rating_levels_description", ("description",)),
    ("exhibition_ratings", "exhibition_ratings_pk", ("exhibition_rating_id",)),
    ("exhibition_ratings", "exhibition_ratings_natural", ("time_at", "exhibition_id", "rating_id")),
    ("exhibition_requests", "exhibition_requests_pk", ("exhibition_request_id",)),
    ("exhibition_requests", "exhibition_requests_natural", ("time_at", "exhibition_id", "request_id")),
]

# References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("exhibitions", "floor_name", "floors", "floor_name"),
    ("exhibitions", "department_name", "departments", "department_name"),
    ("exhibition_ratings", "exhibition_id", "exhibitions", "exhibition_id"),
    ("exhibition_requests", "exhibition_id", "exhibitions", "exhibition_id"),
    ("exhibition_ratings", "rating_id", "rating_levels", "rating_id"),
    ("exhibition_requests", "request_id", "request_types", "request_id"),
]

CHECK_COLUMNS_SCHEMA = "table_name string, row_key string, column_name string, violation string"


def _row_key(df: DataFrame) -> Column:
    return F.col(df.columns[0]).cast("string")


def is_blank(c: Column) -> Column:
    """Empty or only spaces; a null is never blank."""
    return F.trim(c) == ""


def column_violations(df: DataFrame, table: str, rules) -> DataFrame:
    """One row per broken rule and row of one table."""
    checks = []
    for column, kinds, max_len in rules:
        c = F.col(column)
        if "null" in kinds:
            checks.append((c.isNull(), column, "null"))
        if "blank" in kinds:
            checks.append((F.coalesce(is_blank(c), F.lit(False)), column, "blank"))
        if max_len is not None:
            checks.append((F.coalesce(F.length(c) > max_len, F.lit(False)), column, "too_long"))
    found = F.filter(
        F.array(*[
            F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("violation")))
            for cond, col, kind in checks
        ]),
        lambda x: x.isNotNull(),
    )
    any_broken = reduce(lambda a, b: a | b, [cond for cond, _, _ in checks])
    return (
        df.where(any_broken)
        .select(F.lit(table).alias("table_name"), _row_key(df).alias("row_key"), F.explode(found).alias("v"))
        .select("table_name", "row_key", "v.column_name", "v.violation")
    )


def check_columns(tables: dict) -> DataFrame:
    """Missing, blank and over-long required values across the museum tables."""
    parts = [column_violations(tables[t], t, rules) for t, rules in COLUMN_RULES.items() if t in tables]
    return reduce(DataFrame.unionByName, parts)


def check_time_bounds(tables: dict, as_of: datetime = config.DEFAULT_AS_OF,
                      tolerance: timedelta = config.FUTURE_TOLERANCE) -> DataFrame:
    """Exhibitions opening after as_of's UTC date and facts timed past as_of + tolerance."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    as_of_day = F.lit(as_of.astimezone(config.DEFAULT_AS_OF.tzinfo).date())
    limit = as_of_ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(tolerance.total_seconds()))
    exh = tables["exhibitions"]
    parts = [
        exh.where(F.col("exhibition_start_date") > as_of_day).select(
            F.lit("exhibitions").alias("table_name"), _row_key(exh).alias("row_key"),
            F.lit("exhibition_start_date").alias("column_name"),
        )
    ]
    for name in ("exhibition_ratings", "exhibition_requests"):
        t = tables[name]
        parts.append(t.where(F.col("time_at") > limit).select(
            F.lit(name).alias("table_name"), _row_key(t).alias("row_key"), F.lit("time_at").alias("column_name"),
        ))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    parts = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        c = tables[child]
        keys = tables[parent].select(F.col(parent_column).alias("_parent_key"))
        dangling = c.where(F.col(column).isNotNull()).join(
            keys, F.col(column) == F.col("_parent_key"), "left_anti"
        )
        parts.append(dangling.select(
            F.lit(child).alias("child_table"), _row_key(c).alias("row_key"),
            F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value"),
        ))
    return reduce(DataFrame.unionByName, parts)


def check_unique(tables: dict) -> DataFrame:
    """Rows sharing a non-null primary or unique key with another row of their table.

    Keys are counted with a hash aggregation that combines on the map side, so
    a key repeated millions of times costs no more than a rare one; only the
    repeated keys are joined back to their rows.
    """
    parts = []
    for table, name, keys in UNIQUE_KEYS:
        t = tables[table]
        key_cols = list(keys)
        filled = t.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key_cols]))
        repeated = filled.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("group_size")).where(
            F.col("group_size") > 1
        )
        rows = filled.select(_row_key(t).alias("row_key"), *key_cols).join(repeated, key_cols, "inner")
        parts.append(rows.select(
            F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), "row_key", "group_size",
        ))
    return reduce(DataFrame.unionByName, parts)


def resolve_dimension_keys(exhibitions: DataFrame, floors: DataFrame, departments: DataFrame) -> DataFrame:
    """Exhibition rows with floor_id and department_id resolved by exact name; no match gives null."""
    f = floors.select(F.col("floor_name").alias("_floor_name"), "floor_id")
    d = departments.select(F.col("department_name").alias("_department_name"), "department_id")
    return (
        exhibitions.join(f, exhibitions["floor_name"] == f["_floor_name"], "left")
        .join(d, exhibitions["department_name"] == d["_department_name"], "left")
        .drop("_floor_name", "_department_name")
    )


def exhibition_rejections(seed: DataFrame, floors: DataFrame, departments: DataFrame,
                          as_of: datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Each raw exhibition row with its resolved ids and the constraints it breaks.

    Adds floor_id, department_id and ``broken`` (array of rule names, empty
    when the row may be stored).
    """
    resolved = resolve_dimension_keys(seed, floors, departments)
    as_of_day = F.lit(as_of.astimezone(config.DEFAULT_AS_OF.tzinfo).date())
    public_id_count = F.count(F.lit(1)).over(Window.partitionBy("public_id"))
    c = F.col
    rules = [
        ("exhibition_name_null", c("exhibition_name").isNull()),
        ("floor_unresolved", c("floor_id").isNull()),
        ("start_date_null", c("exhibition_start_date").isNull()),
        ("public_id_null", c("public_id").isNull()),
        ("exhibition_name_blank", is_blank(c("exhibition_name"))),
        ("public_id_blank", is_blank(c("public_id"))),
        ("description_blank", is_blank(c("description"))),
        ("exhibition_name_too_long", F.length(c("exhibition_name")) > 50),
        ("public_id_too_long", F.length(c("public_id")) > 10),
        ("start_date_in_future", c("exhibition_start_date") > as_of_day),
        ("public_id_repeated", c("public_id").isNotNull() & (c("_public_id_rows") > 1)),
    ]
    counted = resolved.withColumn("_public_id_rows", public_id_count)
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return counted.withColumn("broken", broken).drop("_public_id_rows")
