"""Choosing documents that read like a target set, by importance resampling.

Two generative models of hashed word unigrams and bigrams are fitted: one on
target documents, one on the whole corpus.  The log of their likelihood ratio
is a document's importance weight, and adding Gumbel noise to the logs and
keeping the largest sums draws documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from anchorline.llm.common import WORDS, hash_grams, hash_words, running_total, text_blocks
from anchorline.session import stash

BUCKETS = 1 << 17


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Per block of texts: its first text, each n-gram's bucket and text, and the number of texts."""
    for first, data, offsets in text_blocks(texts):
        words, bounds = hash_words(data, offsets, WORDS, split_punctuation=True)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        pairs = np.flatnonzero(owner[1:] == owner[:-1])
        grams = np.concatenate([words, hash_grams(words, 2)[pairs]])
        yield first, (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[pairs]]), len(offsets) - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition: how often each bucket occurs in all texts and in target texts."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first, buckets, owner, _ in _grams(batch.column(0)):
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[target[first + owner]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "target"])


def log_ratios(documents: DataFrame, targets: DataFrame, max_targets: int = 20_000, smoothing: float = 2.0) -> np.ndarray:
    """Log probability ratio of each bucket, target to corpus.

    The corpus model counts every document.  The target model counts those
    named by ``targets`` (``doc_id``), at most ``max_targets`` of them, which
    bounds the broadcast list.
    """
    named = targets.select("doc_id").where("doc_id is not null").distinct()
    named = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_targets).withColumn("is_target", F.lit(True))
    marked = documents.select("doc_id", "text").join(F.broadcast(named), "doc_id", "left")
    counted = marked.select("text", F.coalesce("is_target", F.lit(False)).alias("target")).mapInArrow(
        _count, "bucket bigint, raw bigint, target bigint"
    )
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toLocalIterator():
        raw[r[0]], target[r[0]] = r[1], r[2]
    if not target.sum():
        return np.zeros(BUCKETS)
    corpus = (raw + smoothing) / (raw + smoothing).sum()
    # The corpus model is the prior of the target model.
    return np.log((target + smoothing * BUCKETS * corpus) / (target.sum() + smoothing * BUCKETS) / corpus)


def resample(documents: DataFrame, targets: DataFrame, share: float, seed: int = 3) -> DataFrame:
    """``(doc_id, log_weight, selected)`` of every row; ``selected`` marks the drawn ``share`` of all rows.

    Texts without words weigh 0, the corpus average.  Without target
    documents all weigh the same and the draw is uniform.  The noise depends
    on ``seed``, ``doc_id`` and the text, so reruns agree; among equal sums the
    smaller ``doc_id`` is drawn first.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, targets))

    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for first, buckets, owner, n in _grams(texts):
            out[first : first + n] = np.bincount(owner, ratios.value[buckets], n)
        return pa.array(out)

    uniform = (F.shiftrightunsigned("noise", 11) + 0.5) / float(1 << 53)
    noise = F.xxhash64(F.lit(seed), "doc_id", "text").alias("noise")
    scored = stash(documents.select("doc_id", noise, F.arrow_udf(weigh, DoubleType())("text").alias("log_weight")), "weights")
    drawn = scored.withColumn("order", -(F.col("log_weight") - F.log(-F.log(uniform)))).withColumn("one", F.lit(1))
    ranked = running_total(drawn, "one", ["order", "doc_id"], "rank")
    return ranked.select("doc_id", "log_weight", (F.col("rank") <= F.lit(round(scored.count() * share))).alias("selected"))
