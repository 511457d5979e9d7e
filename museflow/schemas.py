"""Declared schemas of the landed records and the museum tables."""

from pyspark.sql import types as T

# Raw broker records as the landing sink writes them.
RECORD_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("broker_ts", T.TimestampType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Rejected records are kept with the first rule that they break.
QUARANTINE = T.StructType([*RECORD_SCHEMA.fields, T.StructField("reject_reason", T.StringType(), True)])

FLOORS = T.StructType([
    T.StructField("floor_id", T.IntegerType(), True),
    T.StructField("floor_name", T.StringType(), True),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.IntegerType(), True),
    T.StructField("department_name", T.StringType(), True),
])

REQUEST_TYPES = T.StructType([
    T.StructField("request_id", T.IntegerType(), True),
    T.StructField("request_value", T.IntegerType(), True),
    T.StructField("description", T.StringType(), True),
])

RATING_LEVELS = T.StructType([
    T.StructField("rating_id", T.IntegerType(), True),
    T.StructField("rating_value", T.IntegerType(), True),
    T.StructField("description", T.StringType(), True),
])

# Raw exhibition seed rows: floor and department given by name.
EXHIBITION_SEED = T.StructType([
    T.StructField("exhibition_id", T.IntegerType(), True),
    T.StructField("exhibition_name", T.StringType(), True),
    T.StructField("floor_name", T.StringType(), True),
    T.StructField("department_name", T.StringType(), True),
    T.StructField("exhibition_start_date", T.DateType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("public_id", T.StringType(), True),
])

# Typed exhibition dimension: floor and department resolved to ids.
EXHIBITION = T.StructType([
    T.StructField("exhibition_id", T.IntegerType(), True),
    T.StructField("exhibition_name", T.StringType(), True),
    T.StructField("floor_id", T.IntegerType(), True),
    T.StructField("department_id", T.IntegerType(), True),
    T.StructField("exhibition_start_date", T.DateType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("public_id", T.StringType(), True),
])

EXHIBITION_RATINGS = T.StructType([
    T.StructField("exhibition_rating_id", T.LongType(), True),
    T.StructField("time_at", T.TimestampType(), True),
    T.StructField("exhibition_id", T.IntegerType(), True),
    T.StructField("rating_id", T.IntegerType(), True),
])

EXHIBITION_REQUESTS = T.StructType([
    T.StructField("exhibition_request_id", T.LongType(), True),
    T.StructField("time_at", T.TimestampType(), True),
    T.StructField("exhibition_id", T.IntegerType(), True),
    T.StructField("request_id", T.IntegerType(), True),
])

# Landed table name -> declared schema.
TABLES = {
    "kiosk_messages": RECORD_SCHEMA,
    "floors": FLOORS,
    "departments": DEPARTMENTS,
    "request_types": REQUEST_TYPES,
    "rating_levels": RATING_LEVELS,
    "exhibitions": EXHIBITION_SEED,
    "exhibition_ratings": EXHIBITION_RATINGS,
    "exhibition_requests": EXHIBITION_REQUESTS,
}

# Fact table layout: (table, surrogate id column, button id column, lookup table).
FACT_TABLES = {
    "rating": ("exhibition_ratings", "exhibition_rating_id", "rating_id"),
    "request": ("exhibition_requests", "exhibition_request_id", "request_id"),
}

# Fact rows as the transform emits them, before surrogate ids.
FACT_COLUMNS = ("fact_kind", "time_at", "exhibition_id", "button_id")
FACT_SCHEMA = T.StructType([
    T.StructField("fact_kind", T.StringType(), False),
    T.StructField("time_at", T.TimestampType(), True),
    T.StructField("exhibition_id", T.IntegerType(), True),
    T.StructField("button_id", T.IntegerType(), True),
])
