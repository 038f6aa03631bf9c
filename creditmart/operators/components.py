"""Connected groups in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.sources.files import materialize


def connected(links: DataFrame) -> DataFrame:
    """Every ``id`` that the links (a, b) join to a smaller one, with ``root``, the
    smallest id that it can reach.

    Each round points all neighbours of an id, and then the id itself, at the smallest
    one among them. Groups end as stars around their smallest id after a number of
    rounds that grows with the logarithm of their size, and no group is ever gathered
    in one task. Every round is written, so that a lost executor repeats little.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct(), "links")
    while True:
        both = edges.union(edges.select("root", "id")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("root"))
        larger = both.join(lowest, "id").where("other > id").select(
            F.col("other").alias("id"), "root").distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").select(
            F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(F.col("root")).alias("id"),
            F.col("least").alias("root")).distinct()
        changed = materialize(smaller, "links")
        if changed.exceptAll(edges).isEmpty() and edges.exceptAll(changed).isEmpty():
            return changed
        edges = changed
