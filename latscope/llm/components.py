"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latscope.operators.materialize import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links``, whose columns are a and b.

    Every round points each node to the least node among itself and its
    neighbours and merges the nodes that point to the same one.  The links
    that remain between merged nodes go into the next round, until there are
    none; a star of any size is gone after one round.  Node ids should be
    hashes, so that long chains shrink by a constant share a round.  Nodes with
    many links cost no more than others: their links are reduced where they
    lie, and only one row for each node and round is kept.
    """
    levels = []
    while True:
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        level = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                       .select("node", F.least("node", "least").alias("root")), "components")
        levels.append(level)
        links = stored(links.join(level.toDF("a", "root_a"), "a").join(level.toDF("b", "root_b"), "b")
                       .where(F.col("root_a") != F.col("root_b"))
                       .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                       .distinct(), "links")
        if links.isEmpty():
            break
    found = levels.pop()
    while levels:
        above = found.toDF("root", "top")
        found = levels.pop().join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return found
