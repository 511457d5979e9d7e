"""ISO-8601 event times: shape check, written wall clock and UTC instant.

Accepted text: ``YYYY-MM-DD``, optionally followed by ``T`` or one space and
``hh``, ``hh:mm``, ``hh:mm:ss`` or ``hh:mm:ss.f`` (1 to 6 fraction digits), then
optionally ``Z`` or ``+hh:mm``/``-hh:mm``. Fields must form a real date, time and
offset. The wall clock is the date and time as written; the instant is the wall
clock minus the offset, and a time without offset is read as UTC.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATETIME = (
    r"\A\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}(?::\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Completes a date and time that stops early.
_MIDNIGHT = "0000-00-00T00:00:00"
_FIRST_YEAR = -62_135_596_800 * MICROS_PER_SECOND


def _iso_kind(text: Column) -> Column:
    """How a text of the ISO_DATETIME shape gives its offset; its length and last characters tell."""
    signed = (F.length(text) >= len("YYYY-MM-DDThh+hh:mm")) & F.substring(text, -6, 1).isin("+", "-")
    return F.when(text.endswith("Z"), "z").when(signed, "offset").when(text.isNotNull(), "none")


def _iso_micros(text: Column, kind: Column) -> Column:
    """The written date and time as microseconds since 1970, or null if there is no such date or time."""
    size = F.length(text) - F.when(kind == "offset", 6).when(kind == "z", 1).otherwise(0)
    rest = F.substr(F.lit(_MIDNIGHT), size + 1)
    return F.unix_micros(F.concat(F.substr(text, F.lit(1), size), rest, F.lit("Z")).try_cast("timestamp"))


def _iso_offset(text: Column) -> Column:
    """Microseconds of the ``+hh:mm`` or ``-hh:mm`` that a text ends with."""
    minutes = F.substring(text, -5, 2).cast("long") * 60 + F.substring(text, -2, 2).cast("long")
    return F.when(F.substring(text, -6, 1) == "-", -minutes).otherwise(minutes) * (60 * MICROS_PER_SECOND)


def _iso_struct(zone: str | None) -> Column:
    text, kind, wall = F.col("_iso"), F.col("_iso_kind"), F.col("_iso_wall")
    instant = F.timestamp_micros(wall - F.when(kind == "offset", _iso_offset(text)).otherwise(0))
    if zone is not None:
        instant = F.when(kind == "none", F.to_utc_timestamp(F.timestamp_micros(wall), zone)).otherwise(instant)
    return F.struct(
        wall.isNotNull().alias("ok"),
        F.timestamp_add("MICROSECOND", wall, F.lit("1970-01-01").cast("timestamp_ntz")).alias("wall_clock"),
        instant.alias("instant"),
        F.pmod(wall, F.lit(MICROS_PER_DAY)).alias("tod_micros"),
        F.when(wall.isNotNull(), kind).alias("offset_kind"),
    )


def with_event_time(df: DataFrame, text: str, out: str, zone: str | None = None) -> DataFrame:
    """Add struct column ``out`` parsed from string column ``text``.

    The struct holds ok, wall_clock (timestamp_ntz), instant (timestamp),
    tod_micros (written time of day in microseconds) and offset_kind ('offset',
    'z' or 'none'). For text that is not a valid date-time, ok is false and
    every other field is null. A time without an offset is local time in
    ``zone``, by default UTC. The shape is matched once; after that, each part
    of the text is found by its place.
    """
    shaped = df.withColumn("_iso", F.when(F.col(text).rlike(ISO_DATETIME), F.col(text)))
    kinds = shaped.withColumn("_iso_kind", _iso_kind(F.col("_iso")))
    parsed = kinds.withColumn("_iso_wall", _iso_micros(F.col("_iso"), F.col("_iso_kind")))
    # Calendars start with year 1, though timestamps can hold earlier ones.
    valued = parsed.withColumn("_iso_wall", F.when(F.col("_iso_wall") >= _FIRST_YEAR, F.col("_iso_wall")))
    return valued.withColumn(out, _iso_struct(zone)).drop("_iso", "_iso_kind", "_iso_wall")


def time_of_day_micros(t) -> int:
    """Microseconds since midnight of a datetime.time."""
    return ((t.hour * 60 + t.minute) * 60 + t.second) * MICROS_PER_SECOND + t.microsecond


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0 to 23) of an instant in UTC."""
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / (3600 * MICROS_PER_SECOND)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    hour = 3600 * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(hour)))
