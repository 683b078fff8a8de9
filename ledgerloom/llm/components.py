"""Connected components of an edge table, by alternating stars.

Each round hangs every node's larger neighbours, then its smaller ones, onto
its smallest neighbour, until every component is a star around its smallest
node. Hubs are only met in aggregates that combine before the shuffle and in
joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for the nodes of ``edges`` (bigint ``a``, ``b``).

    The component is its smallest node. Loops and repeated edges do no harm;
    a node without any other neighbour is left out.
    """
    edges = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "component-edges")
    state = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.inline(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                 .filter("a != b").distinct())
        edges = saved(small, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
