"""From valid events to distinct facts: joins, routing, projection, de-duplication.

A valid event (msg_id, at, site, val, type) becomes at most one fact:
``(fact_kind, time_at, exhibition_id, button_id)``. Ratings (val 0 to 4) look up
rating_levels by rating_value; help requests (val -1) look up request_types by
request_value = type. Ids are never button values; they come from the lookups.
All lookups are small dimensions joined by broadcast, so events never shuffle
until the final de-duplication, which aggregates partially before its shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from museflow import config

FACT_KEY = ("fact_kind", "time_at", "exhibition_id", "button_id")


def _route() -> Column:
    return (
        F.when(F.col("val").between(config.RATING_MIN, config.RATING_MAX), F.lit("rating"))
        .when(F.col("val") == config.REQUEST_VAL, F.lit("request"))
    )


def drop_missing_value(events: DataFrame) -> DataFrame:
    """Drop events that carry no usable button value (val null)."""
    return events.dropna(subset=["val"])


def route_events(events: DataFrame) -> DataFrame:
    """msg_id and route: 'rating' for val 0 or more, 'request' for val -1.

    An event with a lower val goes to neither branch and is absent.
    """
    routed = events.select(
        "msg_id",
        F.when(F.col("val") >= 0, F.lit("rating"))
        .when(F.col("val") == config.REQUEST_VAL, F.lit("request"))
        .alias("route"),
    )
    return routed.where(F.col("route").isNotNull())


def project_facts(events: DataFrame) -> DataFrame:
    """Fact-shaped rows before any lookup: the button value is val for a rating
    and the request type for a help request. Repeated presses stay."""
    kind = _route()
    return events.select(
        "msg_id",
        kind.alias("fact_kind"),
        F.col("at").alias("time_at"),
        F.col("site").alias("exhibition_id"),
        F.when(kind == "rating", F.col("val")).otherwise(F.col("type")).alias("button_value"),
    ).where(F.col("fact_kind").isNotNull())


def join_exhibition(events: DataFrame, exhibitions: DataFrame) -> DataFrame:
    """Events whose site is an exhibition, with exhibition_id and exhibition_name."""
    exh = exhibitions.select("exhibition_id", "exhibition_name")
    return events.join(exh, events["site"] == exh["exhibition_id"], "inner")


def join_rating(events: DataFrame, rating_levels: DataFrame) -> DataFrame:
    """Rating events (val 0 to 4) with the rating_id whose rating_value equals val."""
    ratings = events.where(F.col("val").between(config.RATING_MIN, config.RATING_MAX))
    lookup = rating_levels.select("rating_id", "rating_value")
    return ratings.join(lookup, ratings["val"] == lookup["rating_value"], "inner").drop("rating_value")


def join_request(events: DataFrame, request_types: DataFrame) -> DataFrame:
    """Help requests (val -1) with the request_id whose request_value equals type."""
    requests = events.where(F.col("val") == config.REQUEST_VAL)
    lookup = request_types.select("request_id", "request_value")
    return requests.join(lookup, requests["type"] == lookup["request_value"], "inner").drop("request_value")


def button_lookup(rating_levels: DataFrame, request_types: DataFrame) -> DataFrame:
    """Both button lookups as one table: fact_kind, button_value, button_id, button_description."""
    ratings = rating_levels.select(
        F.lit("rating").alias("fact_kind"),
        F.col("rating_value").alias("button_value"),
        F.col("rating_id").alias("button_id"),
        F.col("description").alias("button_description"),
    )
    requests = request_types.select(
        F.lit("request").alias("fact_kind"),
        F.col("request_value").alias("button_value"),
        F.col("request_id").alias("button_id"),
        F.col("description").alias("button_description"),
    )
    return ratings.unionByName(requests)


def resolve_buttons(events: DataFrame, exhibitions: DataFrame, rating_levels: DataFrame,
                    request_types: DataFrame) -> DataFrame:
    """Every valid event that yields a fact, one row per event:
    msg_id, fact_kind, time_at, exhibition_id, exhibition_name, button_id,
    button_description. Events for unknown sites or buttons drop out."""
    projected = project_facts(events)
    exh = exhibitions.select(F.col("exhibition_id").alias("_exh_id"), "exhibition_name")
    with_exh = projected.join(exh, projected["exhibition_id"] == exh["_exh_id"], "inner").drop("_exh_id")
    lookup = button_lookup(rating_levels, request_types).withColumnsRenamed(
        {"fact_kind": "_kind", "button_value": "_value"}
    )
    joined = with_exh.join(
        lookup,
        (with_exh["fact_kind"] == lookup["_kind"]) & (with_exh["button_value"] == lookup["_value"]),
        "inner",
    )
    return joined.select(
        "msg_id", "fact_kind", "time_at", "exhibition_id", "exhibition_name", "button_id", "button_description"
    )


def transform_events(events: DataFrame, exhibitions: DataFrame, rating_levels: DataFrame,
                     request_types: DataFrame) -> DataFrame:
    """Distinct (fact_kind, time_at, exhibition_id, button_id) of the events."""
    resolved = resolve_buttons(events, exhibitions, rating_levels, request_types)
    return resolved.select(*FACT_KEY).dropDuplicates(list(FACT_KEY))


def dedupe_facts(events: DataFrame, exhibitions: DataFrame, rating_levels: DataFrame,
                 request_types: DataFrame) -> DataFrame:
    """Distinct facts with ``copies``: how many distinct msg_ids gave each one."""
    resolved = resolve_buttons(events, exhibitions, rating_levels, request_types)
    return resolved.groupBy(*FACT_KEY).agg(F.count_distinct("msg_id").alias("copies"))


def rating_facts(events: DataFrame, exhibitions: DataFrame, rating_levels: DataFrame) -> DataFrame:
    """Distinct (time_at, exhibition_id, rating_id) of the rating events."""
    joined = join_rating(join_exhibition(events, exhibitions), rating_levels)
    return joined.select(
        F.col("at").alias("time_at"), "exhibition_id", "rating_id"
    ).dropDuplicates(["time_at", "exhibition_id", "rating_id"])


def request_facts(events: DataFrame, exhibitions: DataFrame, request_types: DataFrame) -> DataFrame:
    """Distinct (time_at, exhibition_id, request_id) of the help-request events."""
    joined = join_request(join_exhibition(events, exhibitions), request_types)
    return joined.select(
        F.col("at").alias("time_at"), "exhibition_id", "request_id"
    ).dropDuplicates(["time_at", "exhibition_id", "request_id"])


def facts_of_kind(facts: DataFrame, kind: str, button_column: str) -> DataFrame:
    """The rows of one kind from a fact union, with the table's button column name."""
    return facts.where(F.col("fact_kind") == kind).select(
        "time_at", "exhibition_id", F.col("button_id").alias(button_column)
    )
