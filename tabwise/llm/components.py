"""Connected components of a large graph, by moving links towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reached) for all nodes in ``links`` (a, b).

    Each round links a node's neighbours to the smallest of them: first its
    larger neighbours, then its smaller ones and itself. The links keep their
    components and end as stars around the roots, after a number of rounds that
    grows with the logarithm of the longest path. No step gathers a node's
    neighbours in one place; each round is checkpointed to the shared folder.
    """
    edges = _downward(links.select("a", "b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _downward(large).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = _downward(small.select("e.*")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        roots.select("node", F.col("node").alias("root")))


def _downward(links: DataFrame) -> DataFrame:
    """Each link from its larger to its smaller node, without loops."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
