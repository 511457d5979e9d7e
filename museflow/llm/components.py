"""Connected components of a link table, by alternating star contraction.

The rows of a node with very many neighbours are spread over ``SALTS`` groups.
Every pass shuffles the links several times, and each task of a shuffle leaves
files of its own, so the tasks follow the number of links.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from museflow.session import materialize

SALTS = 64
TASK_LINKS = 100_000


def _with_least(edges: DataFrame, tasks: int) -> DataFrame:
    """Add m, the smallest b that the same a is linked to.

    The minimum of each salt is taken first; the overall one then returns to the salts that a node really has,
    so no task gets all rows of a node and a node with few rows isn't copied.
    """
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)))
    per_salt = salted.groupBy("a", "salt").agg(F.min("b").alias("m")).coalesce(tasks)
    least = per_salt.groupBy("a").agg(F.min("m").alias("m"), F.collect_list("salt").alias("salts")).coalesce(tasks)
    return salted.join(least.select("a", "m", F.explode("salts").alias("salt")), ["a", "salt"]).drop("salt").coalesce(tasks)


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, itself included."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b").coalesce(tasks)
    return _with_least(both, tasks).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    # The node's link to its smallest neighbour stays; each other neighbour is linked to that one instead.
    moved = F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a"))
    return _with_least(edges, tasks).select(moved.alias("a"), F.col("m").alias("b")).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: columns id and component.

    ``links`` has two long columns; direction, repeats and self-links don't
    matter. Nodes without a link to another node are left out. Links shrink
    towards one star per component; the number of passes grows with the
    logarithm of the longest chain.
    """
    a, b = links.columns
    edges = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    tasks = max(1, ceil(edges.count() / TASK_LINKS))  # passes never add links
    edges = edges.coalesce(tasks)
    while True:
        # Done when no node is both a centre and a member, and each member has one centre.
        centres = edges.select(F.col("b").alias("node"), F.lit(0).alias("as_member"), F.lit(1).alias("as_centre"))
        members = edges.select(F.col("a").alias("node"), F.lit(1).alias("as_member"), F.lit(0).alias("as_centre"))
        roles = centres.union(members).groupBy("node").agg(F.sum("as_member").alias("m"), F.max("as_centre").alias("c"))
        if roles.where("m + c > 1").isEmpty():
            member = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return member.union(edges.select("b", "b").distinct().coalesce(tasks))
        edges = materialize(_small_star(_large_star(edges, tasks), tasks))
