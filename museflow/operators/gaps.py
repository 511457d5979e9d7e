"""What follows a row, and where a sequence has holes, without sorting a whole key in one task.

Rows are dealt to buckets along their order, such as hours or ranges of
offsets. Inside a bucket a window finds the next row; only each bucket's first
and last values meet in one place per key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from museflow.session import materialize


def with_next(rows: DataFrame, keys: list[str], value: str, bucket: Column) -> DataFrame:
    """Add ``next``: the next larger ``value`` among rows of the same ``keys``, null for the last.

    ``bucket`` must never fall as ``value`` rises. Rows must be distinct in keys and value.
    """
    dealt = rows.withColumn("_bucket", bucket)
    firsts = dealt.groupBy(*keys, "_bucket").agg(F.min(value).alias("_first"))
    after = firsts.select(*keys, "_bucket", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_after"))
    inside = F.lead(value).over(Window.partitionBy(*keys, "_bucket").orderBy(value))
    return dealt.withColumn("_inside", inside).join(after, [*keys, "_bucket"]).withColumn(
        "next", F.coalesce("_inside", "_after")).drop("_bucket", "_inside", "_after")


def missing_ranges(records: DataFrame, range_length: int = 1_000_000) -> DataFrame:
    """Ranges of offsets that no record of a broker partition has, between its smallest and largest offset.

    Returns kafka_partition, first_missing, last_missing, missing, and the
    broker times of the records beside the range. Copies of a record change nothing.
    """
    present = records.groupBy("kafka_partition", "kafka_offset").agg(
        F.min("broker_ts").alias("earliest"), F.max("broker_ts").alias("latest"))
    placed = present.select("kafka_partition", "latest", F.struct("kafka_offset", "earliest").alias("at"))
    followed = with_next(placed, ["kafka_partition"], "at", F.floor(F.col("at.kafka_offset") / range_length))
    first, last = F.col("at.kafka_offset") + 1, F.col("next.kafka_offset") - 1
    return followed.where(first <= last).select(
        "kafka_partition", first.alias("first_missing"), last.alias("last_missing"), (last - first + 1).alias("missing"),
        F.col("latest").alias("last_ts_before"), F.col("next.earliest").alias("first_ts_after"))


def silent_spells(records: DataFrame, threshold_hours: float = 24) -> DataFrame:
    """Spells of more than ``threshold_hours`` in which a kiosk sent nothing.

    Two times in one stretch of that length can't be further apart, so each
    kiosk's first and last time per stretch are enough. A spell that goes on at
    the latest time of all records has no end (silent_until is null). Records
    without a kiosk only count for that latest time.
    """
    micros = int(threshold_hours * 3_600_000_000)
    now = records.agg(F.max("broker_ts").alias("now")).first()["now"]
    stretches = records.where(F.col("msg_key").isNotNull()).groupBy(
        "msg_key", F.floor(F.unix_micros("broker_ts") / micros).alias("stretch")
    ).agg(F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last"))
    until = F.lead("first").over(Window.partitionBy("msg_key").orderBy("stretch"))
    length = F.unix_micros(F.coalesce("silent_until", F.lit(now).cast("timestamp"))) - F.unix_micros("silent_from")
    return stretches.select("msg_key", F.col("last").alias("silent_from"), until.alias("silent_until")).where(length > micros).withColumn(
        "silent_hours", length / 3_600_000_000)


def next_presses(presses: DataFrame) -> DataFrame:
    """The first press at the same exhibition after each press that ``asked`` for staff, whatever its kind.

    Takes time_at, exhibition_id and asked; repeated rows and rows without a
    time change nothing. Returns one row per distinct time and exhibition that
    asked, with next_press_at and response_seconds, both null when no later
    press exists. The distinct presses are kept, as finding what follows them
    takes them twice.
    """
    distinct = presses.where(F.col("time_at").isNotNull()).groupBy("exhibition_id", "time_at").agg(F.max("asked").alias("asked"))
    hour = F.floor(F.unix_micros("time_at") / 3_600_000_000)
    return with_next(materialize(distinct), ["exhibition_id"], "time_at", hour).where("asked").select(
        "time_at", "exhibition_id", F.col("next").alias("next_press_at"),
        ((F.unix_micros("next") - F.unix_micros("time_at")) / 1_000_000).alias("response_seconds"))
