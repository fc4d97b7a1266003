"""Removing passages that an earlier document holds already.

A passage repeats where a window of ``window`` words stands in two documents.
Windows are compared by their hashes, partitioned by the smallest short run in
them, and only where a partition can hold a repeat:

1. Every window belongs to the smallest of the short runs (``prefix`` words)
   in it.  Equal windows have the same smallest run, so only those that occur
   in two documents are followed further: the prefixes.
2. Windows below a prefix that follow each other are kept together as a
   branch.  Equal branches are compared once, however many documents hold them.
3. Only prefixes with several branches are split into their windows, and the
   earliest document of each is found.

Each step is a plain aggregation, so a passage shared by any number of
documents is never gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.llm.common import WORDS, hash_grams, hash_words, text_blocks
from anchorline.session import stash

NOTHING = hashlib.sha256(b"").hexdigest()


def smallest_runs(words: np.ndarray, bounds: np.ndarray, prefix: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows that lie in one text, and the hash of the smallest run of each."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, width, span = hash_grams(words, prefix), 1, window - prefix + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(owner[: len(least)] == owner[window - 1 :])
    return starts, least[starts]


def _scan(prefix: int, window: int):
    """Per document: its key, number of words, digest of its words and its smallest runs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, runs = [], [], []
            for first, data, offsets in text_blocks(batch.column(2)):
                words, bounds = hash_words(data, offsets, WORDS)
                starts, least = smallest_runs(words, bounds, prefix, window)
                counts.extend(np.diff(bounds).tolist())
                cuts = np.searchsorted(starts, bounds)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    runs.append(np.unique(least[a:b]).view(np.int64))
                    plain = b" ".join(data[offsets[i] : offsets[i + 1]].tobytes().split())
                    digests.append(hashlib.sha256(plain).hexdigest())
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(runs, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "part", "n_words", "words", "runs"])

    return scan


def _branches(prefix: int, window: int):
    """Windows that follow each other below one shared prefix, as the hashes of their words."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                words, bounds = hash_words(data, offsets, WORDS)
                starts, least = smallest_runs(words, bounds, prefix, window)
                owner = np.searchsorted(bounds, starts, "right") - 1
                wanted = np.zeros(len(starts), bool)
                cuts = np.searchsorted(starts, bounds)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    keys = np.array(batch.column(3)[first + i].values, np.int64).view(np.uint64)
                    wanted[a:b] = np.isin(least[a:b], keys)
                starts, least, owner = starts[wanted], least[wanted], owner[wanted]
                if not len(starts):
                    continue
                new = np.ones(len(starts), bool)
                new[1:] = (np.diff(starts) != 1) | (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
                heads = np.flatnonzero(new)
                rows = pa.array(first + owner[heads])
                ends = pa.array(np.append(heads, len(starts)), pa.int32())
                windows = pa.ListArray.from_arrays(ends, pa.array(hash_grams(words, window)[starts].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(least[heads].view(np.int64)),
                        pa.array(starts[heads] - bounds[owner[heads]]),
                        windows,
                    ],
                    ["doc_id", "part", "prefix", "start", "windows"],
                )

    return branch


def _keep(window: int):
    """Per document: how many words the repeated windows cover, and the digest of the others."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, starts, counts in zip(*(batch.column(i) for i in (2, 3, 4)), strict=True):
                words = (text.as_py() or "").encode().split()
                cover = np.zeros(len(words) + 1, np.int64)
                first = np.array(starts.values, np.int64)
                np.add.at(cover, first, 1)
                np.add.at(cover, first + np.array(counts.values, np.int64) + window - 1, -1)
                free = np.cumsum(cover)[:-1] == 0
                removed.append(len(words) - int(free.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(free)]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "part", "n_removed", "kept"],
            )

    return keep


def remove_repeats(documents: DataFrame, window: int = 50, prefix: int = 12) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept)`` of every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of anything but ASCII white space.  A word goes when it
    lies in ``window`` consecutive words that also start in a document with a
    smaller ``doc_id``.  ``kept`` holds the remaining words, joined by blanks,
    of documents that lost some but not all; it is NULL for the others.
    Texts with fewer words than the window, NULL texts and rows without a
    ``doc_id`` lose nothing.  Rows that share a ``doc_id`` are one document.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("part"), "text"
    )
    scanned = stash(
        texts.mapInArrow(_scan(prefix, window), "doc_id bigint, part bigint, n_words bigint, words string, runs array<bigint>"),
        "scanned",
    )
    # Copies of an earlier document go as a whole and need no tree.
    long = scanned.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    firsts = stash(long.groupBy("words").agg(F.min("doc_id").alias("first")), "firsts")
    leading = long.join(firsts, "words").where("doc_id = first").select("doc_id", "part", F.explode("runs").alias("prefix"))
    shared = leading.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("prefix")
    followed = leading.join(shared, "prefix").groupBy("doc_id", "part").agg(F.collect_set("prefix").alias("prefixes"))
    suspects = stash(texts.join(followed, ["doc_id", "part"]), "suspects")

    branches = stash(
        suspects.select("doc_id", "part", "text", "prefixes").mapInArrow(
            _branches(prefix, window), "doc_id bigint, part bigint, prefix bigint, start bigint, windows array<bigint>"
        ).withColumn("branch", F.xxhash64("windows")),
        "branches",
    )
    nodes = stash(branches.groupBy("prefix", "branch").agg(F.min("doc_id").alias("first"), F.any_value("windows").alias("windows")), "nodes")
    split = nodes.groupBy("prefix").count().where("count > 1").select("prefix")
    windows = nodes.join(split, "prefix").select("prefix", "branch", "first", F.posexplode("windows").alias("at", "window"))
    # One column for both parts of the key, so that the windows of a common
    # prefix are dealt out anew instead of staying where the prefix is.
    leaves = windows.withColumn("leaf", F.struct("prefix", "window")).drop("window")
    # Written before it is joined, so that the join can split a leaf that stands in many branches.
    spread = leaves.groupBy("leaf").agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
    earliest = stash(spread.where("earliest < latest").drop("latest"), "earliest")
    late = leaves.join(earliest, "leaf").where("earliest < first")
    parts = late.groupBy("prefix", "branch").agg(F.collect_set("at").alias("ats"))
    known = nodes.select("prefix", "branch", "first").join(parts, ["prefix", "branch"], "left")
    whole = F.array(F.struct(F.col("start"), F.size("windows").cast("bigint").alias("count")))
    single = F.transform("ats", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).cast("bigint").alias("count")))
    repeated = branches.join(known, ["prefix", "branch"]).select(
        "doc_id", "part", F.inline(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(single))
    )
    covered = repeated.groupBy("doc_id", "part").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    edited = (
        suspects.join(covered, ["doc_id", "part"])
        .select("doc_id", "part", "text", F.col("spans.start").alias("starts"), F.col("spans.count").alias("counts"))
        .mapInArrow(_keep(window), "doc_id bigint, part bigint, n_removed bigint, kept string")
        .dropDuplicates(["doc_id", "part"])
    )
    copy = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False))
    lost = F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
    digest = F.when(copy, F.lit(NOTHING)).otherwise(F.coalesce(F.sha2("kept", 256), F.col("words")))
    return (
        scanned.drop("runs")
        .join(firsts, "words", "left")
        .join(edited, ["doc_id", "part"], "left")
        .select("doc_id", "n_words", lost.alias("n_removed"), digest.alias("kept_sha256"), F.when(~copy, F.col("kept")).alias("kept"))
    )
