"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.llm.stored import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair (node, other) with the smallest other of its node."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(smallest, "node")


def _links(frame: DataFrame, node: str, other: str) -> DataFrame:
    return frame.select(F.col(node).alias("node"), F.col(other).alias("other")).filter("node > other")


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per linked node, the smallest node that links lead to.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. The links stay as many as they were or get
    fewer, and the number of passes grows with the logarithm of the longest chain. Each pass is
    written. Links with a NULL end and links of a node to itself say nothing.

    Returns node and component, without nodes that have no link to another.
    """
    now = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    now, before = stored(now.distinct(), "links"), None
    while True:
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _to_smallest(both).filter("other > node").select("other", F.least("node", "least").alias("least"))
        now = _links(larger, "other", "least").distinct()
        smaller = _to_smallest(now)
        now = _links(smaller, "other", "least").unionByName(_links(smaller, "node", "least")).distinct()
        now = stored(now, "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component"))
        before = state
