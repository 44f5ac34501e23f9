"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlake.llm.staging import stored


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them.

    ``larger_only`` moves only neighbours above the node itself; otherwise a
    node gathers those below it and joins them.
    """
    ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        ends = ends.where("b < a")
    smallest = ends.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    near = ends.join(smallest, "a")
    moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger_only else (
        near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Node ``a`` and the smallest node ``b`` of its component, for all but the smallest.

    ``links`` has two long columns ``a`` and ``b``.  Neighbourhoods are folded
    into stars in turns until nothing changes; the number of turns grows with
    the logarithm of a component's size, and no neighbourhood is ever gathered.
    """
    links = links.where("a <> b")
    before = None
    while True:
        links = stored(_toward_smallest(_toward_smallest(links, True), False), "components")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links
        before = now
