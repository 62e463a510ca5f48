"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duosync.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is its least node.

    In each round every node ties its neighbours and itself to the least node among them, which
    keeps what is connected connected and roughly halves distances.  It ends when nothing
    changes: each node then has one link, to its component.  A link of a node to itself is allowed.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        tied = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(tied.union(least.toDF("a", "b")).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
        state = now
