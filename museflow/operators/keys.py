"""Natural-key anti-joins and surrogate ids for the fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Fewest buckets used to number new rows in parallel; by default there are as
# many as the session's shuffle partitions.
MIN_ID_BUCKETS = 64


def new_rows_only(batch: DataFrame, stored: DataFrame, batch_button: str, stored_button: str) -> DataFrame:
    """Batch rows whose (time_at, exhibition_id, button) is not in ``stored``.

    A null on either side never matches, so a batch row with a null time is
    always kept (and must be refused by the caller before loading).
    """
    target = stored.select(
        F.col("time_at").alias("_t"), F.col("exhibition_id").alias("_e"), F.col(stored_button).alias("_b")
    ).where(F.col("_t").isNotNull())
    cond = (
        (batch["time_at"] == target["_t"])
        & (batch["exhibition_id"] == target["_e"])
        & (batch[batch_button] == target["_b"])
    )
    return batch.join(target, cond, "left_anti")


def new_facts_only(facts: DataFrame, stored_ratings: DataFrame, stored_requests: DataFrame) -> DataFrame:
    """Fact rows (fact_kind, time_at, exhibition_id, button_id) not yet stored in their kind's table."""
    ratings = new_rows_only(facts.where(F.col("fact_kind") == "rating"), stored_ratings, "button_id", "rating_id")
    requests = new_rows_only(facts.where(F.col("fact_kind") == "request"), stored_requests, "button_id", "request_id")
    return ratings.unionByName(requests)


def max_id(stored: DataFrame, id_column: str) -> int:
    """Largest stored id, 0 for an empty table (a single scalar reaches the driver)."""
    row = stored.agg(F.max(id_column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_surrogate_keys(rows: DataFrame, key_columns, id_column: str, start_after: int,
                          buckets: int | None = None) -> DataFrame:
    """Number ``rows`` start_after + 1, + 2, ... without gaps, as an identity column would.

    Rows are hashed on their key into ``buckets`` buckets and numbered inside
    each bucket in key order, in parallel. The per-bucket counts (one row per
    bucket) give each bucket's offset. The numbering depends only on the keys,
    so a recomputed partition gets the same ids. Keys must be unique. Without
    ``buckets``, there are as many as the session's shuffle partitions (at
    least MIN_ID_BUCKETS), so each numbering task holds a share of the rows.
    """
    if buckets is None:
        configured = rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
        buckets = max(MIN_ID_BUCKETS, int(configured))
    keys = [F.col(k) for k in key_columns]
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[k.asc_nulls_first() for k in keys]))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per bucket: a bounded table, safe to broadcast.
    joined = numbered.join(F.broadcast(offsets), "_bucket", "left")
    ident = F.lit(start_after) + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_rn")
    return joined.withColumn(id_column, ident.cast("long")).drop("_bucket", "_rn", "_before")
