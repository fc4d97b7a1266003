"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in random order.  A document's virtual
finish time is the number of words its source has sent up to and including
it, divided by the source's target; merging all queues by finish time keeps
every prefix of the mix near the target shares, and cutting the merged queue
at the total budget gives each source its target to within a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anchorline.llm.common import running_total
from anchorline.session import stash


def source_targets(sized: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """``(source, source_size, queue, target)``: one row per source, NULL being a source of its own.

    Sources in code-point order, NULL last, take ``weights`` in turn.  They
    share ``budget`` times all words by weight; a source gets at most
    ``repeats`` times its own size and the excess goes to the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The windows below run over one row per source.
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("queue") - 1, F.lit(len(weights))) + 1)
    weighed = sources.withColumn("queue", F.row_number().over(named)).withColumn("weight", weight)
    cap = F.col("source_size") * float(repeats)
    fill = Window.orderBy(cap / F.col("weight"), "queue")
    full = F.coalesce(F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * float(budget)
    levels = weighed.withColumn("level", (total - full) / open_weight)
    # The highest level is where the sources that are not full meet.
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", "queue", F.least(cap, level * F.col("weight")).alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    repeats: int = 2,
    seed: int = 23,
) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id``, ``source`` and ``size`` (words, not NULL;
    other columns are ignored).  Returns one row per input row: ``doc_id,
    source, size, source_size, target, copies, taken``, where ``taken`` is
    ``copies * size``.  The order in a queue depends on ``seed`` and
    ``doc_id`` alone, so reruns agree; documents that finish at the same
    virtual time are taken or left together.  Empty documents cost nothing
    and are taken with their neighbours.  No documents give no rows.
    """
    sized = stash(documents.select("doc_id", "source", F.col("size").cast("bigint").alias("size")), "sized")
    targets = source_targets(sized, weights, budget, repeats)
    queued = (
        sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .drop("name")
        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    )
    sent = running_total(queued, "size", ["key", "doc_id", "size"], "sent", groups=["queue"])
    passes = [F.col("sent") + F.col("source_size") * i for i in range(repeats)]
    finish = F.array(*[F.when(F.col("target") > 0, p / F.col("target")).otherwise(0.0) for p in passes])
    timed = stash(sent.withColumn("finish", finish), "timed")
    merged = running_total(
        timed.select("size", "queue", "key", F.explode("finish").alias("time")), "size", ["time", "queue", "key"], "total"
    )
    allowed = sized.agg(F.sum("size")).first()[0] or 0
    last = merged.where(F.col("total") <= allowed * float(budget)).agg(F.max("time")).first()[0]
    copies = F.size(F.filter("finish", lambda t: t <= F.lit(last if last is not None else -1.0)))
    return timed.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def apply_mix(documents: DataFrame, size: Column, **options) -> DataFrame:
    """The mix itself: ``documents`` with each row repeated as often as it is taken, in no fixed order.

    ``size`` gives a row's words; ``options`` are those of :func:`mix_sources`.
    Rows that share a ``doc_id`` are taken equally often.
    """
    mix = mix_sources(documents.select("doc_id", "source", size.alias("size")), **options)
    copies = mix.groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    rows = documents.join(copies, F.col("doc_id").eqNullSafe(F.col("_taken")))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(documents.columns)
