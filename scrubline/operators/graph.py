"""Connected components of records linked through shared keys.

The input is a bipartite edge list (record id, link key). Labels start as
the record ids; each round sends the smallest label of every key's records
to all records of that key and then lets every record adopt its label's own
label (pointer jumping), until no label changes. Every step is an
aggregation (partially combined before its shuffle) or an equi-join, so a
key shared by a third of all records is combined map-side and its join is
split by adaptive skew handling; no group is ever collected into one task.
Each round's labels are checkpointed to the shared checkpoint folder, so
the lineage stays one round deep and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.operators.integrity import splittable
from scrubline.sources.storage import work_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label (smallest member id) per node.

    ``nodes`` has column ``id`` (distinct); ``edges`` has columns ``id`` and
    ``key``. Nodes without edges are alone. Columns: id, component.
    """
    spark = nodes.sparkSession
    work_root(spark)
    edges = edges.select("id", "key").where(F.col("key").isNotNull()).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    moved = 1
    while moved:
        key_label = edges.join(labels, "id").groupBy(*splittable("key")).agg(F.min("label").alias("key_label"))
        offered = edges.join(key_label.drop("_part"), "key").groupBy("id").agg(F.min("key_label").alias("offer"))
        stepped = labels.join(offered, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        # Pointer jumping: a node also takes its label's own label, which is
        # never larger and lies in the same component, so chains shorten
        # geometrically instead of by one step per round.
        hop = stepped.select(F.col("id").alias("_via"), F.col("label").alias("_far"))
        updated = stepped.join(hop, stepped["label"] == hop["_via"], "left").select(
            "id",
            F.least(F.col("label"), F.coalesce(F.col("_far"), F.col("label"))).alias("label"),
            (F.least(F.col("label"), F.coalesce(F.col("_far"), F.col("label"))) < F.col("_old")).alias("_moved"),
        ).checkpoint()
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
    return labels.select("id", F.col("label").alias("component"))
