"""Record-level jobs over the landed kiosk feed.

Each job reads ``<data_dir>/kiosk_messages.parquet`` (and the lookups it
needs) and returns one row per distinct record or per distinct fact. Records
landed twice share a msg_id and count once.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from museflow import config
from museflow.operators import accounting, transform, validate
from museflow.session import materialize
from museflow.sources.tables import Dimensions, read_records

log = logging.getLogger(__name__)


def _checked(spark: SparkSession, data_dir: str, *columns: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Annotated records, one row per msg_id, with the requested check columns."""
    records = read_records(spark, data_dir).select("msg_id", "value")
    annotated = validate.annotate_records(records, as_of=as_of)
    keep = ["msg_id", *columns]
    return validate.distinct_records(annotated.select(*keep), *keep)


def _events(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    return validate.valid_events(read_records(spark, data_dir), distinct=distinct)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: 'null_payload', 'undecodable' or null when the payload is one JSON value."""
    return _checked(spark, data_dir, "decode_status")


def check_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decodable record: 'not_object', 'missing_field' or null."""
    df = _checked(spark, data_dir, "decode_status", "structure_status")
    return df.where(F.col("decode_status").isNull()).select("msg_id", "structure_status")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record whose payload object has key at: ok, wall_clock and instant."""
    df = _checked(spark, data_dir, "_is_object", "_has_at", "at_ok", "wall_clock", "instant")
    return df.where(F.col("_is_object") & F.col("_has_at")).select(
        "msg_id", F.col("at_ok").alias("ok"), "wall_clock", "instant"
    )


def check_not_future(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per record whose at parses: is the instant at most as_of + 5 minutes?"""
    df = _checked(spark, data_dir, "_is_object", "at_ok", "not_future", as_of=as_of)
    return df.where(F.col("_is_object") & F.col("at_ok")).select("msg_id", "not_future")


def check_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record whose at parses: is the written clock within opening hours?"""
    df = _checked(spark, data_dir, "_is_object", "at_ok", "in_hours")
    return df.where(F.col("_is_object") & F.col("at_ok")).select("msg_id", "in_hours")


def check_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record whose payload object has key val: is val a JSON integer from -1 to 4?"""
    df = _checked(spark, data_dir, "_is_object", "_has_val", "val_ok")
    return df.where(F.col("_is_object") & F.col("_has_val")).select("msg_id", "val_ok")


def check_request_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per help request (val the integer -1): is type the number 0 or 1?"""
    df = _checked(spark, data_dir, "_is_object", "val_int", "type_ok")
    return df.where(F.col("_is_object") & (F.col("val_int") == config.REQUEST_VAL)).select("msg_id", "type_ok")


def check_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record whose payload object has key site: the first failing site rule and the site number."""
    df = _checked(spark, data_dir, "_is_object", "site_present", "site_status", "site_value")
    return df.where(F.col("_is_object") & F.col("site_present")).select("msg_id", "site_status", "site_value")


def validate_messages(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per record: the first failing rule as reject_reason, null when valid."""
    return validate.validate_messages(read_records(spark, data_dir), as_of=as_of)


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records as typed events: msg_id, at, site, val, type."""
    return _events(spark, data_dir)


def drop_missing_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records with an integer val (any range): msg_id, val."""
    df = _checked(spark, data_dir, "structure_status", "decode_status", "val_int")
    loose = df.where(F.col("decode_status").isNull() & F.col("structure_status").isNull())
    return transform.drop_missing_value(loose.select("msg_id", F.col("val_int").alias("val")))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event's branch: 'rating' or 'request'."""
    return transform.route_events(_events(spark, data_dir))


def project_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events as fact-shaped rows before any lookup."""
    return transform.project_facts(_events(spark, data_dir))


def join_exhibition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events attached to their exhibition: msg_id, exhibition_id, exhibition_name."""
    dims = Dimensions(spark, data_dir)
    return transform.join_exhibition(_events(spark, data_dir), dims.exhibitions).select(
        "msg_id", "exhibition_id", "exhibition_name"
    )


def join_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating events with their rating_id."""
    dims = Dimensions(spark, data_dir)
    return transform.join_rating(_events(spark, data_dir), dims.rating_levels).select("msg_id", "rating_id")


def join_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid help requests with their request_id."""
    dims = Dimensions(spark, data_dir)
    return transform.join_request(_events(spark, data_dir), dims.request_types).select("msg_id", "request_id")


def rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating facts (time_at, exhibition_id, rating_id) of the feed."""
    dims = Dimensions(spark, data_dir)
    return transform.rating_facts(_events(spark, data_dir, distinct=False), dims.exhibitions, dims.rating_levels)


def request_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct help-request facts (time_at, exhibition_id, request_id) of the feed."""
    dims = Dimensions(spark, data_dir)
    return transform.request_facts(_events(spark, data_dir, distinct=False), dims.exhibitions, dims.request_types)


def feed_facts(spark: SparkSession, data_dir: str, dims: Dimensions | None = None) -> DataFrame:
    """Distinct (fact_kind, time_at, exhibition_id, button_id) of the whole feed."""
    return feed_fact_rows(spark, data_dir, dims).dropDuplicates(list(transform.FACT_KEY))


def feed_fact_rows(spark: SparkSession, data_dir: str, dims: Dimensions | None = None) -> DataFrame:
    """(fact_kind, time_at, exhibition_id, button_id) of every valid record, repeats included,
    for callers that de-duplicate together with other facts."""
    dims = dims or Dimensions(spark, data_dir)
    resolved = transform.resolve_buttons(
        _events(spark, data_dir, distinct=False), dims.exhibitions, dims.rating_levels, dims.request_types
    )
    return resolved.select(*transform.FACT_KEY)


def dedupe_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct facts with the number of distinct records that gave each."""
    dims = Dimensions(spark, data_dir)
    return transform.dedupe_facts(
        _events(spark, data_dir, distinct=False), dims.exhibitions, dims.rating_levels, dims.request_types
    )


def feed_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = Dimensions(spark, data_dir)
    return accounting.row_accounting(
        read_records(spark, data_dir), dims.exhibitions, dims.rating_levels, dims.request_types
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day: received, rejected, valid, matched, duplicates removed, facts, lost."""
    return feed_accounting(spark, data_dir)


def loss_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker day with valid records: the loss grade."""
    return accounting.loss_severity(feed_accounting(spark, data_dir))


def transform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid events as distinct rating and request facts; the batch's loss is graded and logged.

    The loss is that of the whole feed as one batch: a press delivered on two
    days is one fact. The records are read once, and only facts are kept.
    """
    dims = Dimensions(spark, data_dir)
    counted = materialize(accounting.counted_facts(
        accounting.typed_records(read_records(spark, data_dir)), dims.exhibitions, dims.rating_levels, dims.request_types))
    totals = accounting.batch_totals(counted)
    if totals["severity"] is not None:
        log.log(logging.INFO if totals["severity"] == config.SEVERITY_INFO else logging.WARNING,
                "feed batch: %(lost)d of %(valid)d valid records produced no fact (%(severity)s)", totals)
    return counted.where(F.col("fact_kind").isNotNull()).select(*transform.FACT_KEY)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per reject reason (null for valid ones) and their share of all records."""
    reasons = validate.validate_messages(read_records(spark, data_dir))
    counted = reasons.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("records"))
    return counted.select(
        "reject_reason", "records",
        # The grouped result has one row per reason, so a global window is cheap.
        (F.col("records") / F.sum("records").over(Window.partitionBy())).alias("share"),
    )
