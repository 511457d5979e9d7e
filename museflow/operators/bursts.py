"""Bursts of presses, found in parallel however busy a kiosk is.

Presses are first joined within each hour. Only the first and last burst of an
hour can go on in another one, so only those meet in one place per kiosk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(length: Column) -> Column:
    return F.concat(length.cast("string"), F.lit(" microseconds"))


def votes(presses: DataFrame, keys: list[str], gap_seconds: float = 10) -> DataFrame:
    """One row per burst: runs of presses of the same ``keys`` that follow each other by at most ``gap_seconds``.

    Takes ``keys`` (nulls count as one value), time_at and rating_value; repeated rows count once and rows
    without a time or a value not at all. Returns ``keys``, started_at, ended_at, presses and vote, their mean rating.
    """
    gap = round(gap_seconds * 1_000_000)  # sessions that touch are joined: a press exactly this much later belongs
    hour = F.floor(F.unix_micros("time_at") / 3_600_000_000)
    within = presses.where("time_at is not null and rating_value is not null").select(*keys, "time_at", "rating_value").distinct().groupBy(
        *keys, hour.alias("_hour"), F.session_window("time_at", f"{gap} microseconds").alias("_session")
    ).agg(F.min("time_at").alias("started_at"), F.max("time_at").alias("ended_at"),
          F.count("*").alias("presses"), F.sum("rating_value").alias("total")).drop("_session")
    of_hour = Window.partitionBy(*keys, "_hour")
    first, last = F.min("started_at").over(of_hour), F.max("started_at").over(of_hour)
    placed = within.withColumn("_edge", F.col("started_at").isin(first, last))
    length = F.unix_micros("ended_at") - F.unix_micros("started_at") + gap
    joined = placed.where("_edge").groupBy(*keys, F.session_window("started_at", _micros(length)).alias("_session")).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("presses").alias("presses"), F.sum("total").alias("total"))
    columns = [*keys, "started_at", "ended_at", "presses", "total"]
    return joined.select(*columns).union(placed.where("not _edge").select(*columns)).withColumn(
        "vote", F.col("total") / F.col("presses")).drop("total")
