"""Mixing the sources of a corpus to target weights, as weighted fair queueing.

Every source is a queue of its documents in a fixed random order, played at
most ``repeats`` times. A copy's virtual finish time is the number of words
its source has sent by then, divided by the source's weight. Reading all
queues in order of finish time until the total budget is spent gives every
source its share; a source that runs dry leaves its time to the others, in
proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.running import running_total
from scrubline.llm.storage import written

WEIGHTS = (3, 1, 2)

#: How often a queue is searched for documents that fit behind one that does not.
FILLS = 2

#: A word is a run of characters other than space and the controls 0x09 to 0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Words each source is to give: ``source``, ``number``, ``weight``, ``source_size``, ``target``.

    ``sizes`` has columns source and size. Sources in code point order, null
    last, take the weights in turn. The targets add up to ``share`` times all
    words; none exceeds ``repeats`` times its source, and the excess goes to
    the other sources by weight. One row per source passes through one task.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_time", "number")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(turn, (F.col("number") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(repeats))
        .withColumn("limit_time", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
        # If the sources before this one (by the time they run dry) gave all they have, when would the rest finish?
        .withColumn("spent", F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("time", (F.col("budget") - F.col("spent")) / F.col("open"))
        .withColumn("end", F.max(F.when(F.col("time") <= F.col("limit_time"), F.col("time"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("end") * F.col("weight"), F.col("most"))))
        .select("source", "number", "weight", "source_size", "target")
    )


def fair_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    repeats: int = 2,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """How often the mix takes each document, and when.

    Returns one row per row of ``docs``: ``row`` (the columns named in
    ``carry``, all by default), ``size`` in words, ``source_size`` and
    ``target`` of its source, ``copies`` taken, ``finish`` (the virtual finish
    time of its first copy) and ``lap`` (how much later each further one
    finishes).

    Documents are taken whole. A document too long for what its source has left
    is passed over for later ones that fit, and what then remains goes to the
    one waiting document that comes closest, if any. A null or empty text has
    size 0. A null source is a source of its own. Rows without an id queue
    like all others, and rows equal in id, text and source are taken alike.
    The order follows from id and text, so reruns agree.
    """
    source = F.col(source_col).cast("string")
    spread = F.xxhash64(F.lit("queue"), F.col(id_col), F.col(text_col))
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = written(docs.select(source.alias("source"), spread.alias("spread"), words.alias("size")), "sizes")
    targets = written(source_targets(sizes, weights, share, repeats), "targets")
    queues = (
        sizes.groupBy("source", "spread")
        .agg(F.max("size").alias("size"), F.sum("size").alias("all_size"))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
    )
    queues = running_total(queues, "number", "spread", ["size"], F.col("all_size"), sizes.count(), "before")
    end = F.col("before") + F.col("all_size")
    ends = [end + F.col("source_size") * k for k in range(repeats)]
    queues = written(queues.withColumn("copies", sum(F.when(e <= F.col("target"), 1).otherwise(0) for e in ends)), "queues")

    def waiting(queues: DataFrame) -> DataFrame:
        """Documents not yet taken in their source's last lap, with the ``gap`` up to its target."""
        sent = F.sum(F.col("all_size") * F.col("copies"))
        gaps = queues.groupBy("number").agg((F.max("target") - sent).alias("gap"), F.min("copies").alias("lap"))
        return queues.join(gaps, "number").where((F.col("copies") == F.col("lap")) & (F.col("copies") < repeats))

    for _ in range(FILLS):
        fitting = waiting(queues).where("all_size between 1 and gap").select("number", "spread", "all_size", "gap")
        fitting = running_total(fitting, "number", "spread", ["all_size"], F.col("all_size"), sizes.count(), "ahead")
        more = fitting.where("ahead + all_size <= gap").select("number", "spread", F.lit(1).alias("more"))
        queues = queues.join(more, ["number", "spread"], "left")
        queues = written(queues.withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more"), "queues")
    miss = F.abs(F.col("gap") - F.col("all_size"))
    last = (
        waiting(queues)
        .where(miss < F.col("gap"))
        .groupBy("number")
        .agg(F.min_by("spread", F.struct(miss, "spread")).alias("last"))
    )
    decided = queues.join(last, "number", "left").select(
        F.col("source").alias("_source"),
        F.col("spread").alias("_spread"),
        "size",
        "source_size",
        "target",
        (F.col("copies") + F.when(F.col("spread") == F.col("last"), 1).otherwise(0)).alias("copies"),
        (end / F.col("weight")).alias("finish"),
        (F.col("source_size") / F.col("weight")).alias("lap"),
    )
    rows = docs.select(
        F.struct(*[docs[c] for c in (carry or docs.columns)]).alias("row"), source.alias("source"), spread.alias("spread")
    )
    return rows.join(
        decided, (F.col("spread") == F.col("_spread")) & F.col("source").eqNullSafe(F.col("_source"))
    ).select("row", "size", "source_size", "target", "copies", "finish", "lap")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the taken copies of ``docs``, sorted by virtual finish time.

    Takes the options of :func:`fair_mix`; columns are those of ``docs``.
    """
    taken = fair_mix(docs, **options).where("copies > 0")
    copies = taken.select("row", "finish", "lap", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    return copies.orderBy(F.col("finish") + F.col("copy") * F.col("lap")).select("row.*")
