"""Connected components of an edge list, by alternating star contractions.

Each round hangs every node's larger neighbours, then its smaller ones, onto
the smallest neighbour. The edge list never grows, rounds grow with the
logarithm of the graph, and each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.storage import written


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only the larger, or only the smaller, and itself) to its smallest one."""
    if larger:
        around = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    joined = around.join(low, "u")
    if larger:
        hung = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        hung = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            low.select("u", F.col("low").alias("v"))
        )
    return hung.where("u <> v").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest id of its component) for every id in the pairs ``a``, ``b``.

    Pairs with a null or with equal ends are ignored.
    """
    edges = written(links.where("a <> b").select(F.col("a").alias("u"), F.col("b").alias("v")), "links")
    state = None
    while True:
        edges = written(_hang(_hang(edges, True), False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(
        roots.select("id", F.col("id").alias("label"))
    )
