"""Record validation: every rule as a column, the first failure as the reason.

All rules are evaluated in one narrow pass over the records, inside the JVM:
the payload is parsed once into a VARIANT and each field is typed from it.
Nothing is dropped here; ``valid_events`` keeps the records without a reason.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from museflow import config
from museflow.functions import event_time, payload

# Columns added by ``annotate_records``.
CHECK_COLUMNS = (
    "decode_status", "structure_status", "at_ok", "wall_clock", "instant",
    "offset_kind", "not_future", "in_hours", "val_present", "val_int", "val_ok",
    "type_ok", "type_int", "site_present", "site_status", "site_value", "reject_reason",
)
# Those of them that an event is made of.
EVENT_COLUMNS = ("instant", "site_value", "val_int", "type_int")


def _as_of_column(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def _latest(as_of, tolerance: timedelta) -> Column:
    """The latest instant that isn't in the future."""
    return _as_of_column(as_of) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(tolerance.total_seconds()))


def annotate_records(
    records: DataFrame,
    as_of: datetime | None = config.DEFAULT_AS_OF,
    opens: time = config.OPENS,
    closes: time = config.CLOSES,
    tolerance: timedelta = config.FUTURE_TOLERANCE,
    keep_document: bool = False,
    zone: str | None = None,
) -> DataFrame:
    """Add every validation column to raw records (one row in, one row out).

    Besides ``CHECK_COLUMNS`` the result has ``_is_object``, ``_has_at`` and
    ``_has_val`` (shape of the payload) and, with ``keep_document``, the
    parsed payload ``_doc``. ``as_of`` is the reference time of the future
    check; None means now. Times written without an offset are local time in
    ``zone``, by default UTC.
    """
    payload.use_last_key_wins(records.sparkSession)
    document = ["_doc"] if keep_document else []
    parsed = payload.with_fields(records, "at", "site", "val", "type", document=document[0] if document else None)
    kinds = parsed.withColumns({
        "_is_object": F.col("_fields").isNotNull(),
        "_at_kind": payload.json_kind(F.col("_fields.at")),
        "_site_kind": payload.json_kind(F.col("_fields.site")),
        "_val_kind": payload.json_kind(F.col("_fields.val")),
        "_type_kind": payload.json_kind(F.col("_fields.type")),
    })
    scalars = _settle(kinds.withColumns({
        "_at_text": F.when(F.col("_at_kind") == "STRING", F.try_variant_get("_fields.at", "$", "string")),
        "_site_text": F.when(F.col("_site_kind") == "STRING", F.try_variant_get("_fields.site", "$", "string")),
        "_site_long": F.when(F.col("_site_kind") == "BIGINT", F.try_variant_get("_fields.site", "$", "bigint")),
        "_val_long": F.when(F.col("_val_kind") == "BIGINT", F.try_variant_get("_fields.val", "$", "bigint")),
        "_type_double": F.when(
            payload.is_json_number(F.col("_type_kind")), F.try_variant_get("_fields.type", "$", "double")
        ),
    }).drop("_fields"))
    timed = _settle(event_time.with_event_time(scalars, "_at_text", "_t", zone).withColumn(
        "_site_digits", F.regexp_replace("_site_text", r"^0+", "")
    ))
    checked = _reasons(timed, _latest(as_of, tolerance), opens, closes)
    extra = ["_is_object", "_has_at", "_has_val", *document]
    keep = [c for c in records.columns] + list(CHECK_COLUMNS) + extra
    return _settle(checked.withColumns({
        "_has_at": F.col("_at_kind").isNotNull(),
        "_has_val": F.col("_val_kind").isNotNull(),
    }).select(*keep))


def _reasons(df: DataFrame, latest: Column, opens: time, closes: time) -> DataFrame:
    c = F.col
    decode_status = (
        F.when(c("value").isNull(), "null_payload")
        .when(~c("_whole"), "undecodable")
    )
    structure_status = F.when(~c("_whole"), None).when(
        ~c("_is_object"), "not_object"
    ).when(
        c("_at_kind").isNull() | c("_site_kind").isNull() | c("_val_kind").isNull(), "missing_field"
    )
    at_ok = F.coalesce(c("_t.ok"), F.lit(False))
    not_future = c("_t.instant") <= latest
    in_hours = c("_t.tod_micros").between(
        event_time.time_of_day_micros(opens), event_time.time_of_day_micros(closes)
    )

    val_present = c("_val_kind").isNotNull()
    val_integer = payload.is_json_integer(c("_val_kind"))
    val_int = c("_val_long")
    val_ok = F.coalesce(val_integer & val_int.between(config.REQUEST_VAL, config.RATING_MAX), F.lit(False))

    type_number = c("_type_double")
    type_in = F.coalesce(type_number.isin(*[float(t) for t in config.REQUEST_TYPES]), F.lit(False))
    type_ok = F.when(val_int == config.REQUEST_VAL, type_in)

    site_text = c("_site_text")
    site_digits = F.coalesce(site_text.rlike(r"\A[0-9]+\z"), F.lit(False))
    site_trimmed = c("_site_digits")
    site_from_text = F.when(F.length(site_trimmed) == 0, F.lit(0)).when(
        F.length(site_trimmed) <= 9, site_trimmed.try_cast("int")
    )
    site_from_number = F.when(c("_site_long").between(-(2**31), 2**31 - 1), c("_site_long").cast("int"))
    # A type name doesn't tell a very long integer from a long number with a fraction; its text does.
    site_long_number = payload.is_json_number(c("_site_kind")) & (c("_site_kind") != "BIGINT")
    site_integer = F.when(site_long_number, payload.written_as_integer(c("_text"), "site")).otherwise(c("_site_kind") == "BIGINT")
    site_number = F.when(c("_site_kind") == "STRING", site_from_text).otherwise(site_from_number)
    in_range = F.coalesce(site_number.between(config.SITE_MIN, config.SITE_MAX), F.lit(False))
    site_status = (
        F.when(c("_site_kind").isNull(), None)
        .when(c("_site_kind") == "BOOLEAN", "site_boolean")
        .when((c("_site_kind") == "STRING") & ~site_digits, "site_not_digits")
        .when((c("_site_kind") != "STRING") & ~site_integer, "site_wrong_type")
        .when(~in_range, "site_out_of_range")
    )

    checked = df.withColumns({
        "decode_status": decode_status,
        "structure_status": structure_status,
        "at_ok": at_ok,
        "wall_clock": c("_t.wall_clock"),
        "instant": c("_t.instant"),
        "tod_micros": c("_t.tod_micros"),
        "offset_kind": c("_t.offset_kind"),
        "not_future": not_future,
        "in_hours": in_hours,
        "val_present": val_present,
        "val_int": val_int,
        "val_ok": val_ok,
        "type_ok": type_ok,
        "type_int": F.when(type_in, type_number.cast("int")),
        "site_present": c("_site_kind").isNotNull(),
        "site_status": site_status,
        "site_value": F.when(site_status.isNull() & c("_site_kind").isNotNull(), site_number),
    })
    return checked.withColumn("reject_reason", _first_failure())


def _first_failure() -> Column:
    """The reject reason that the other check columns give."""
    c = F.col
    return (
        F.when(c("decode_status").isNotNull(), c("decode_status"))
        .when(c("structure_status").isNotNull(), c("structure_status"))
        .when(~c("at_ok"), "bad_timestamp")
        .when(~F.coalesce(c("not_future"), F.lit(False)), "future")
        .when(~F.coalesce(c("in_hours"), F.lit(False)), "outside_hours")
        .when(~c("val_ok"), "bad_val")
        .when(~F.coalesce(c("type_ok"), F.lit(True)), "bad_type")
        .when(c("site_status").isNotNull(), c("site_status"))
    )


def read_as_local_time(checked: DataFrame, zone: str, as_of: datetime | None = config.DEFAULT_AS_OF,
                       tolerance: timedelta = config.FUTURE_TOLERANCE) -> DataFrame:
    """What ``annotate_records`` gives with ``zone``, from records that it checked without one.

    Payloads aren't parsed again: a zone moves the instant of times written
    without an offset, and only the future check depends on that.
    """
    local = F.when(F.col("offset_kind") == "none", F.to_utc_timestamp("instant", zone)).otherwise(F.col("instant"))
    moved = checked.withColumn("instant", local)
    return moved.withColumn("not_future", F.col("instant") <= _latest(as_of, tolerance)).withColumn("reject_reason", _first_failure())


def _settle(df: DataFrame) -> DataFrame:
    """Pass every column through a one-row generator.

    Without it the optimizer pushes later filters on the checks (such as
    ``reject_reason IS NULL``) beneath these projections by inlining their
    definitions, which repeats the payload parse inside the filter and can
    exceed the code generator's limits. Filters on a generator's output stay
    above it, so each check is computed exactly once per record. Placed
    between the parse, the time parse and the rules, it also keeps the
    projections from being merged into one generated method too large for
    the JIT compiler, which roughly halves the stage's CPU time.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """One row per msg_id, keeping ``columns`` (which must include msg_id).

    Copies of a record are equal in every column, so distinct rows over the
    kept columns are distinct records. Grouping on all the columns keeps the
    aggregation hash-based (no sort) and combines copies on the map side.
    """
    keep = list(columns) if "msg_id" in columns else ["msg_id", *columns]
    return records.select(*keep).distinct()


def validate_messages(records: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """msg_id and its first failing rule, null when every rule passes."""
    checked = annotate_records(records.select("msg_id", "value"), as_of=as_of)
    return distinct_records(checked.select("msg_id", "reject_reason"), "msg_id", "reject_reason")


def typed_events(checked: DataFrame, *others: str) -> DataFrame:
    """The event columns of ``annotate_records``: msg_id, at (instant), site, val, type, reject_reason and ``others``."""
    return checked.select(
        "msg_id",
        F.col("instant").alias("at"),
        F.col("site_value").alias("site"),
        F.col("val_int").cast("int").alias("val"),
        F.when(F.col("val_int") == config.REQUEST_VAL, F.col("type_int")).alias("type"),
        "reject_reason",
        *others,
    )


def valid_events(records: DataFrame, as_of=config.DEFAULT_AS_OF, distinct: bool = True, **rules) -> DataFrame:
    """Valid records as typed events: msg_id, at (instant), site, val, type.

    ``type`` is the request type for help requests and null for ratings. With
    ``distinct`` the result has one row per msg_id; without, copies of a record
    stay (for callers that de-duplicate on another key anyway). ``rules`` are
    further arguments of ``annotate_records``.
    """
    typed = typed_events(annotate_records(records.select("msg_id", "value"), as_of=as_of, **rules))
    if distinct:
        typed = distinct_records(typed, "msg_id", "at", "site", "val", "type", "reject_reason")
    return typed.where(F.col("reject_reason").isNull()).drop("reject_reason")
