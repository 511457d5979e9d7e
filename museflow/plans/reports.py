"""Reports over the feed and the stored facts, for dashboards and monitoring.

Facts from the feed and from the stored tables are unioned and de-duplicated
on their natural key, then aggregated. Aggregations combine partially on the
map side, so a hot exhibition or kiosk never lands whole in one task; windows
run only over already-aggregated rows (days x exhibitions, days x kiosks).
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from museflow import config
from museflow.functions.event_time import utc_date, utc_hour
from museflow.operators import bursts, constraints, gaps, transform, validate
from museflow.plans import feed
from museflow.sources.tables import Dimensions, bounded_broadcast, read_records, read_table

FACT_KEY = list(transform.FACT_KEY)


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct natural keys with a time from both stored fact tables, as fact rows."""
    ratings = read_table(spark, data_dir, "exhibition_ratings").select(
        F.lit("rating").alias("fact_kind"), "time_at", "exhibition_id", F.col("rating_id").alias("button_id")
    )
    requests = read_table(spark, data_dir, "exhibition_requests").select(
        F.lit("request").alias("fact_kind"), "time_at", "exhibition_id", F.col("request_id").alias("button_id")
    )
    return ratings.unionByName(requests).where(F.col("time_at").isNotNull())


def all_facts(spark: SparkSession, data_dir: str, kind: str | None = None,
              dims: Dimensions | None = None) -> DataFrame:
    """Stored facts together with the feed's facts, one row per natural key (one shuffle)."""
    both = stored_facts(spark, data_dir).unionByName(feed.feed_fact_rows(spark, data_dir, dims))
    if kind is not None:
        both = both.where(F.col("fact_kind") == kind)
    return both.dropDuplicates(FACT_KEY)


def _ratings_with_value(spark: SparkSession, data_dir: str, dims: Dimensions) -> DataFrame:
    ratings = all_facts(spark, data_dir, "rating", dims)
    lookup = dims.rating_levels.select(F.col("rating_id").alias("button_id"), "rating_value")
    return ratings.join(lookup, "button_id", "inner")


def _mean(values: Column) -> Column:
    return F.avg(values.cast("double"))


def rating_summary_by_exhibition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exhibition: rating presses, presses per rating value and the mean rating."""
    dims = Dimensions(spark, data_dir)
    rated = _ratings_with_value(spark, data_dir, dims)
    per_value = [
        F.count_if(F.col("rating_value") == v).alias(f"rating_{v}")
        for v in range(config.RATING_MIN, config.RATING_MAX + 1)
    ]
    summary = rated.groupBy("exhibition_id").agg(
        F.count(F.lit(1)).alias("presses"), *per_value, _mean(F.col("rating_value")).alias("mean_rating")
    )
    names = dims.exhibitions.select("exhibition_id", "exhibition_name")
    return summary.join(names, "exhibition_id", "left").select(
        "exhibition_id", "exhibition_name", "presses",
        *[f"rating_{v}" for v in range(config.RATING_MIN, config.RATING_MAX + 1)], "mean_rating",
    )


def _daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = Dimensions(spark, data_dir)
    rated = _ratings_with_value(spark, data_dir, dims)
    return rated.groupBy("exhibition_id", utc_date(F.col("time_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("presses"),
        F.sum("rating_value").alias("_total"),
    )


def daily_rating_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per exhibition and UTC day: presses, mean rating and the trailing ``days``-day mean."""
    daily = _daily_ratings(spark, data_dir)
    trailing = (
        Window.partitionBy("exhibition_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "exhibition_id", "day", "presses",
        (F.col("_total") / F.col("presses")).alias("mean_rating"),
        (F.sum("_total").over(trailing) / F.sum("presses").over(trailing)).alias("mean_rating_7d"),
    )


def rating_drift_alerts(spark: SparkSession, data_dir: str, margin: Decimal = Decimal("0.25"), days: int = 7) -> DataFrame:
    """Exhibitions and days whose trailing mean rating lies more than ``margin`` below that of the ``days`` before.

    Means are compared as whole-number fractions, so a fall of exactly the margin raises no alert.
    """
    window = Window.partitionBy("exhibition_id").orderBy(F.unix_date("day"))
    recent, previous = window.rangeBetween(-(days - 1), 0), window.rangeBetween(1 - 2 * days, -days)
    whole = lambda column: column.cast("decimal(19,0)")
    sums = _daily_ratings(spark, data_dir).select(
        "exhibition_id", "day", *(whole(F.sum(c).over(w)).alias(name) for name, c, w in (
            ("total", "_total", recent), ("n", "presses", recent), ("old_total", "_total", previous), ("old_n", "presses", previous))))
    top, bottom = margin.as_integer_ratio()
    fallen = sums.where((F.col("old_total") * F.col("n") - F.col("total") * F.col("old_n")) * bottom > F.col("n") * F.col("old_n") * top)
    names = Dimensions(spark, data_dir).exhibitions.select("exhibition_id", "exhibition_name")
    mean = lambda total, n: F.col(total).cast("double") / F.col(n).cast("double")
    return fallen.join(names, "exhibition_id", "left").select(
        "exhibition_id", "exhibition_name", "day", mean("total", "n").alias("mean_7d"), mean("old_total", "old_n").alias("previous_mean_7d"))


def exhibition_rank_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, exhibitions densely ranked by mean rating, best first."""
    daily = _daily_ratings(spark, data_dir).withColumn("mean_rating", F.col("_total") / F.col("presses"))
    by_day = Window.partitionBy("day").orderBy(F.col("mean_rating").desc())
    return daily.select(
        "day", "exhibition_id", "presses", "mean_rating", F.dense_rank().over(by_day).alias("day_rank")
    )


def hourly_press_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presses per exhibition, kind and UTC hour, with the hour's share of that exhibition and kind."""
    facts = all_facts(spark, data_dir)
    hourly = facts.groupBy("exhibition_id", "fact_kind", utc_hour(F.col("time_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("presses")
    )
    per_pair = Window.partitionBy("exhibition_id", "fact_kind")
    return hourly.select(
        "exhibition_id", "fact_kind", "hour", "presses",
        (F.col("presses") / F.sum("presses").over(per_pair)).alias("share"),
    )


def requests_by_exhibition_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Help, urgent and total requests per UTC day and exhibition."""
    dims = Dimensions(spark, data_dir)
    requests = all_facts(spark, data_dir, "request", dims)
    lookup = dims.request_types.select(F.col("request_id").alias("button_id"), "request_value")
    typed = requests.join(lookup, "button_id", "inner")
    return typed.groupBy(utc_date(F.col("time_at")).alias("day"), "exhibition_id").agg(
        F.count_if(F.col("request_value") == 0).alias("help"),
        F.count_if(F.col("request_value") == 1).alias("urgent"),
        F.count(F.lit(1)).alias("total"),
    )


def _exhibition_places(dims: Dimensions) -> DataFrame:
    """exhibition_id, exhibition_name, floor_name and department_name resolved through ids."""
    resolved = constraints.resolve_dimension_keys(dims.exhibitions, dims.floors, dims.departments)
    floors = dims.floors.select(F.col("floor_id").alias("_fid"), F.col("floor_name").alias("_floor"))
    departments = dims.departments.select(
        F.col("department_id").alias("_did"), F.col("department_name").alias("_department")
    )
    return (
        resolved.join(floors, resolved["floor_id"] == floors["_fid"], "left")
        .join(departments, resolved["department_id"] == departments["_did"], "left")
        .select(
            "exhibition_id", "exhibition_name",
            F.col("_floor").alias("floor_name"), F.col("_department").alias("department_name"),
        )
    )


def exhibition_feedback_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fact with exhibition, floor, department and button details (nulls when unmatched)."""
    dims = Dimensions(spark, data_dir)
    facts = all_facts(spark, data_dir, dims=dims)
    places = bounded_broadcast(_exhibition_places(dims))
    buttons = transform.button_lookup(dims.rating_levels, dims.request_types).select(
        F.col("fact_kind").alias("_kind"), F.col("button_id").alias("_bid"), "button_value", "button_description"
    )
    return (
        facts.join(places, "exhibition_id", "left")
        .join(bounded_broadcast(buttons), (F.col("fact_kind") == F.col("_kind")) & (F.col("button_id") == F.col("_bid")), "left")
        .select(*FACT_KEY, "exhibition_name", "floor_name", "department_name", "button_value", "button_description")
    )


def floor_department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating presses and mean rating per floor and department, floor subtotals and a total."""
    dims = Dimensions(spark, data_dir)
    rated = _ratings_with_value(spark, data_dir, dims)
    places = bounded_broadcast(_exhibition_places(dims).select("exhibition_id", "floor_name", "department_name"))
    placed = rated.join(places, "exhibition_id", "left")
    rolled = placed.rollup("floor_name", "department_name").agg(
        F.count(F.lit(1)).alias("presses"),
        _mean(F.col("rating_value")).alias("mean_rating"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "floor").otherwise("total")
    return rolled.select(level.alias("level"), "floor_name", "department_name", "presses", "mean_rating")


def _events_with_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid events with the record's broker time and kiosk key."""
    records = read_records(spark, data_dir).select("msg_id", "broker_ts", "msg_key", "value")
    checked = validate.annotate_records(records)
    valid = checked.where(F.col("reject_reason").isNull()).select(
        "msg_id", "msg_key", "broker_ts", F.col("instant").alias("time_at")
    )
    return validate.distinct_records(valid, "msg_id", "msg_key", "broker_ts", "time_at")


def _delay_seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000.0


def late_arrivals_report(spark: SparkSession, data_dir: str, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Valid records that reached the broker more than ``threshold`` after the press."""
    events = _events_with_broker(spark, data_dir)
    delay = _delay_seconds(F.col("broker_ts"), F.col("time_at"))
    return events.select("msg_id", "msg_key", "time_at", "broker_ts", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > threshold.total_seconds()
    )


def broker_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC broker day: valid records and approximate p50, p95 and p99 of the press-to-broker delay."""
    events = _events_with_broker(spark, data_dir)
    delays = events.select(
        utc_date(F.col("broker_ts")).alias("day"), _delay_seconds(F.col("broker_ts"), F.col("time_at")).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy)
    return delays.groupBy("day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "day", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once under different record ids, per kiosk key.

    Payloads are first grouped by a 64-bit hash (a small shuffle); only the
    groups that look repeated are then regrouped on the exact bytes, so the
    payload bytes of the other records never move. Two different msg_ids are
    enough for a candidate, so a group needs only its smallest and largest.
    """
    records = read_records(spark, data_dir).where(F.col("value").isNotNull()).select(
        "msg_id", "msg_key", "broker_ts", "value", F.xxhash64("value").alias("_h")
    )
    candidates = (
        records.groupBy("msg_key", "_h")
        .agg(F.min("msg_id").alias("_first"), F.max("msg_id").alias("_last"))
        .where(F.col("_first") < F.col("_last"))
        .select(F.col("msg_key").alias("_key"), F.col("_h").alias("_ch"))
    )
    repeated = records.join(
        candidates, records["msg_key"].eqNullSafe(candidates["_key"]) & (records["_h"] == candidates["_ch"]), "left_semi"
    )
    groups = repeated.groupBy("msg_key", "value").agg(
        F.min("msg_id").alias("first_msg_id"),
        F.count_distinct("msg_id").alias("copies"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_msg_id", "msg_key", "copies", "first_broker_ts", "last_broker_ts"
    )


def kiosk_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kiosk key: records, rejected, reject share and the most common reject reason."""
    records = read_records(spark, data_dir).select("msg_id", "msg_key", "value")
    checked = validate.annotate_records(records).select("msg_id", "msg_key", "reject_reason")
    distinct = validate.distinct_records(checked, "msg_id", "msg_key", "reject_reason")
    per_reason = distinct.groupBy("msg_key", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    # Most frequent reason first, then the alphabetically smallest.
    rank_key = F.struct((-F.col("n")).alias("neg"), F.col("reject_reason").alias("r"))
    per_key = per_reason.groupBy("msg_key").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("reject_reason").isNotNull(), F.col("n")).otherwise(0)).alias("rejected"),
        F.min(F.when(F.col("reject_reason").isNotNull(), rank_key)).alias("_top"),
    )
    return per_key.select(
        "msg_key", "records", "rejected",
        (F.col("rejected") / F.col("records")).alias("reject_share"),
        F.col("_top.r").alias("top_reason"),
    )


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level payload key: how many records carry it."""
    records = read_records(spark, data_dir).select("msg_id", "value")
    checked = validate.annotate_records(records, keep_document=True).where(F.col("_is_object"))
    keyed = checked.select("msg_id", F.json_object_keys(F.to_json("_doc")).alias("keys"))
    distinct = validate.distinct_records(keyed, "msg_id", "keys")
    return distinct.select(F.explode("keys").alias("key_name")).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records")
    )


def approx_distinct_kiosks_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC broker day: approximate distinct kiosk keys and the exact number of records.

    The two counts are taken apart: in one aggregation, Spark would keep a
    sketch of kiosks (13 KB) for every record instead of one for every day.
    """
    records = read_records(spark, data_dir).select(
        "msg_id", "msg_key", utc_date(F.col("broker_ts")).alias("day")
    )
    kiosks = records.groupBy(F.col("day").alias("_day")).agg(F.approx_count_distinct("msg_key", rsd).alias("kiosks"))
    # Copies of a record share its day, so per-day distinct msg_ids is exact.
    counted = records.select("day", "msg_id").distinct().groupBy("day").agg(F.count("msg_id").alias("records"))
    return counted.join(kiosks, F.col("day").eqNullSafe(F.col("_day"))).select("day", "kiosks", "records")


def sampled_reject_audit(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 17,
                         spread_buckets: int = 64) -> DataFrame:
    """Up to k random rejected records per reject reason, with their payload bytes.

    Sampling orders records by a seeded hash of msg_id, so a rerun with the
    same seed picks the same records. A reason's records are first cut to k
    per hash bucket, so no single task ever sorts a whole reason.
    """
    reasons = validate.validate_messages(read_records(spark, data_dir)).where(F.col("reject_reason").isNotNull())
    ranked = reasons.withColumn("_r", F.xxhash64(F.col("msg_id"), F.lit(seed)))
    local = Window.partitionBy("reject_reason", F.pmod(F.col("_r"), F.lit(spread_buckets))).orderBy("_r", "msg_id")
    firsts = ranked.withColumn("_rn", F.row_number().over(local)).where(F.col("_rn") <= k)
    overall = Window.partitionBy("reject_reason").orderBy("_r", "msg_id")
    chosen = firsts.withColumn("_rn", F.row_number().over(overall)).where(F.col("_rn") <= k).select(
        "msg_id", "reject_reason"
    )
    # At most k rows per reason: a bounded set, safe to broadcast.
    payloads = read_records(spark, data_dir).select("msg_id", "value")
    picked = payloads.join(F.broadcast(chosen), "msg_id", "inner")
    return validate.distinct_records(picked, "msg_id", "reject_reason", "value")


def top_kiosks_by_day(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per UTC broker day, the ``top`` kiosk keys sending the most records."""
    records = read_records(spark, data_dir).where(F.col("msg_key").isNotNull()).select(
        "msg_id", "msg_key", utc_date(F.col("broker_ts")).alias("day")
    )
    counts = records.groupBy("day", "msg_key").agg(F.count_distinct("msg_id").alias("records"))
    by_day = Window.partitionBy("day").orderBy(F.col("records").desc(), F.col("msg_key").asc())
    ranked = counts.withColumn("day_rank", F.row_number().over(by_day))
    return ranked.where(F.col("day_rank") <= top).select("day", "day_rank", "msg_key", "records")


def kiosk_clock_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kiosk key: how its parsable event times are written, and how many fall outside opening hours."""
    records = read_records(spark, data_dir).select("msg_id", "msg_key", "value")
    checked = validate.annotate_records(records).where(F.col("_is_object") & F.col("at_ok"))
    styled = validate.distinct_records(
        checked.select("msg_id", "msg_key", "offset_kind", "in_hours"), "msg_id", "msg_key", "offset_kind", "in_hours"
    )
    return styled.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(F.col("offset_kind") == "offset").alias("with_offset"),
        F.count_if(F.col("offset_kind") == "z").alias("with_z"),
        F.count_if(F.col("offset_kind") == "none").alias("no_offset"),
        F.count_if(~F.col("in_hours")).alias("outside_hours"),
    )


def reconcile_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts held by only one side (feed or stored) on UTC days that both sides cover."""
    feed_side = feed.feed_fact_rows(spark, data_dir).select(*FACT_KEY, F.lit(1).alias("_side"))
    stored_side = stored_facts(spark, data_dir).select(*FACT_KEY, F.lit(2).alias("_side"))
    sides = feed_side.unionByName(stored_side).groupBy(*FACT_KEY).agg(F.bit_or("_side").alias("_sides"))
    dated = sides.withColumn("_day", utc_date(F.col("time_at")))
    shared_days = dated.groupBy("_day").agg(F.bit_or("_sides").alias("_both")).where(F.col("_both") == 3)
    one_sided = dated.where(F.col("_sides") != 3).join(shared_days.select("_day"), "_day", "left_semi")
    return one_sided.select(
        *FACT_KEY, F.when(F.col("_sides") == 1, "stream_only").otherwise("stored_only").alias("side")
    )


def missing_offsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of broker offsets that never reached the landed table, to be fetched again."""
    return gaps.missing_ranges(read_table(spark, data_dir, "kiosk_messages"))


def kiosk_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of more than a day in which a kiosk sent nothing, those still going on included."""
    return gaps.silent_spells(read_table(spark, data_dir, "kiosk_messages"))


def exhibition_request_response(spark: SparkSession, data_dir: str, urgent_value: int = 1) -> DataFrame:
    """Time from each urgent request to the next press at the same exhibition, a measure of how fast staff arrive."""
    dims = Dimensions(spark, data_dir)
    urgent = dims.request_types.where(F.col("request_value") == urgent_value).select(
        F.lit("request").alias("fact_kind"), F.col("request_id").alias("button_id"), F.lit(True).alias("urgent"))
    facts = stored_facts(spark, data_dir).unionByName(feed.feed_fact_rows(spark, data_dir, dims))
    return gaps.next_presses(facts.join(urgent, ["fact_kind", "button_id"], "left").withColumn(
        "asked", F.coalesce("urgent", F.lit(False))))


def visitor_votes(spark: SparkSession, data_dir: str, gap_seconds: float = 10) -> DataFrame:
    """One vote per burst of rating presses at a kiosk, so that a visitor who presses many times counts once."""
    dims = Dimensions(spark, data_dir)
    checked = validate.annotate_records(read_records(spark, data_dir).select("msg_id", "msg_key", "value"))
    events = validate.typed_events(checked, "msg_key").where(F.col("reject_reason").isNull())
    rated = transform.join_rating(transform.join_exhibition(events, dims.exhibitions), dims.rating_levels)
    presses = rated.select("msg_key", "exhibition_id", F.col("at").alias("time_at"), F.col("val").alias("rating_value"))
    return bursts.votes(presses, ["msg_key", "exhibition_id"], gap_seconds)
