"""Finding benchmark items inside documents, also when their passages were reordered.

Greedy string tiling covers an item with the longest runs of words that it
shares with a document, each word used once.  Tiling is costly, so it only runs
for documents and items that share enough seeds, runs of five words:

1. Documents are scanned once against a bitmap of all seeds of the benchmark.
   Only the stretches that could belong to an item are kept.
2. Their seeds are joined with those of the items.  The most common seeds of
   each item take no part, as far as the coverage asked for allows.
3. Items of which enough seeds stand in a document are tiled against its stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorline.llm.common import PLAIN_WORDS, hash_grams, hash_words, text_blocks
from anchorline.session import stash

TILE = pa.struct([("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())])
RESULT = "doc_id bigint, item_id bigint, coverage double, tiles array<struct<item_word:int,doc_word:int,words:int>>"
BITMAP_BITS = 1 << 24
# Separates stretches of a document; no word has this hash.
GAP = np.uint64(0)


def plain_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of each text without case and punctuation, in blocks.

    Yields the number of the block's first text, all its words, and where each text begins.
    """
    folded = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " ")
    for first, data, offsets in text_blocks(folded):
        yield first, *hash_words(data, offsets, PLAIN_WORDS)


def seeds(words: np.ndarray, run: int) -> np.ndarray:
    """Hashes of the ``run`` words from each place on; runs of different lengths never share one."""
    return hash_grams(words, run) ^ np.uint64(run * 0x9E3779B97F4A7C15 % (1 << 64))


def _matches(item: np.ndarray, doc: np.ndarray, free_item: np.ndarray, free_doc: np.ndarray, size: int) -> tuple[list, list, list]:
    """Places in item and document of the free runs of ``size`` words that both hold, with the runs' hashes."""
    sides = []
    for words, free in ((item, free_item), (doc, free_doc)):
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[size:] == taken[:-size])
        sides.append((at, hash_grams(words, size)[at]))
    (i, a), (j, b) = sides
    inside = np.isin(b, a)
    return (i, a), j[inside], b[inside]


def tile(item: np.ndarray, doc: np.ndarray, run: int) -> list[tuple[int, int, int]]:
    """``(item word, doc word, words)`` of the greedy tiling: longest shared runs first, none under ``run`` words.

    Runs are looked up by their Karp-Rabin hashes, for falling lengths, in
    memory that grows with the two texts and not with their common places.
    """
    free_item, free_doc, tiles = np.ones(len(item), bool), np.ones(len(doc), bool), []
    longest = min(len(item), len(doc))
    while longest >= run:
        # The greatest length of which a shared run is left; the longest possible one is tried first.
        low, high, size = run - 1, longest, longest
        while low < high:
            if len(_matches(item, doc, free_item, free_doc, size)[1]):
                low = size
            else:
                high = size - 1
            size = (low + high + 1) // 2
        if low < run:
            break
        (places, hashes), at, grams = _matches(item, doc, free_item, free_doc, low)
        waiting: dict[int, list[int]] = {}
        for i, g in zip(places[::-1].tolist(), hashes[::-1].tolist(), strict=True):
            waiting.setdefault(g, []).append(i)
        for j, g in zip(at.tolist(), grams.tolist(), strict=True):
            if not free_doc[j : j + low].all():
                continue
            while waiting[g] and not free_item[waiting[g][-1] : waiting[g][-1] + low].all():
                waiting[g].pop()
            if waiting[g]:
                i = waiting[g].pop()
                tiles.append((i, j, low))
                free_item[i : i + low] = free_doc[j : j + low] = False
        longest = low - 1
    return sorted(tiles)


def _items(benchmark: DataFrame, run: int) -> DataFrame:
    """``item, item_id, words, run``: the words of every item; one shorter than ``run`` is a run by itself."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in plain_words(batch.column(2)):
                ends = pa.array(bounds, pa.int32())
                texts = pa.ListArray.from_arrays(ends, pa.array(words.view(np.int64)))
                runs = pa.array(np.minimum(np.diff(bounds), run), pa.int32())
                rows = slice(first, first + len(texts))
                columns = [batch.column(0)[rows], batch.column(1)[rows], texts, runs]
                yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "words", "run"])

    rows = benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("bigint").alias("item_id"), "text")
    return rows.mapInArrow(read, "item bigint, item_id bigint, words array<bigint>, run int").where("run > 0")


def _item_seeds(items: DataFrame) -> DataFrame:
    """``item, seed, places``: how often each seed stands in an item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words, run in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                found, places = np.unique(seeds(np.array(words.values, np.int64).view(np.uint64), run), return_counts=True)
                columns = [pa.array(np.full(len(found), item)), pa.array(found.view(np.int64)), pa.array(places)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "seed", "places"])

    return items.select("item", "words", "run").mapInArrow(read, "item bigint, seed bigint, places bigint")


def _bitmap(item_seeds: DataFrame) -> np.ndarray:
    """A bit for each possible remainder of a seed; its size is fixed whatever the benchmark holds."""
    bit, width = F.pmod("seed", F.lit(BITMAP_BITS)), 1 << 15
    bits = F.bitmap_construct_agg(bit % width)
    present = np.zeros((BITMAP_BITS // width, width), np.uint8)
    for part, flags in item_seeds.groupBy(F.floor(bit / width)).agg(bits).collect():
        present[part] = np.unpackbits(np.frombuffer(flags, np.uint8), bitorder="little")
    return present.ravel()


def _stretches(documents: DataFrame, present: np.ndarray, runs: list[int]) -> DataFrame:
    """``doc, doc_id, words, places, seeds`` of the documents in which a seed may stand."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(present))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            rows: list[tuple] = []
            for first, words, bounds in plain_words(batch.column(1)):
                near, hits = np.zeros(len(words) + 1, np.int64), []
                for run in runs:
                    grams = seeds(words, run)
                    at = np.flatnonzero(bits[grams & np.uint64(BITMAP_BITS - 1)])
                    owner = np.searchsorted(bounds, at, "right") - 1
                    at = at[at + run <= bounds[owner + 1]]
                    np.add.at(near, at, 1)
                    np.add.at(near, at + run, -1)
                    hits.append((at, grams[at]))
                kept = np.flatnonzero(np.cumsum(near)[:-1])
                owner = np.searchsorted(bounds, kept, "right") - 1
                at, grams = (np.concatenate(x) for x in zip(*hits, strict=True))
                holder = np.searchsorted(bounds, at, "right") - 1
                order = np.argsort(holder, kind="stable")
                grams, holder = grams[order], holder[order]
                for d in np.unique(owner).tolist():
                    places = kept[slice(*np.searchsorted(owner, [d, d + 1]))]
                    breaks = np.flatnonzero(np.diff(places) != 1) + 1
                    stretch = np.insert(words[places], breaks, GAP).view(np.int64)
                    mine = np.unique(grams[slice(*np.searchsorted(holder, [d, d + 1]))]).view(np.int64)
                    rows.append((batch.column(0)[first + d].as_py(), stretch, np.insert(places - bounds[d], breaks, -1), mine))
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            arrays = [pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "words", "places", "seeds"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(scan, "doc_id bigint, words array<bigint>, places array<bigint>, seeds array<bigint>")
    return found.withColumn("doc", F.monotonically_increasing_id())


def _tile_pairs(coverage: float):
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            doc_ids, item_ids, runs = (batch.column(n).to_pylist() for n in ("doc_id", "item_id", "run"))
            for k in range(len(batch)):
                item, doc = (np.array(batch.column(n)[k].values, np.int64).view(np.uint64) for n in ("item_words", "words"))
                tiles = tile(item, doc, runs[k])
                share = sum(t[2] for t in tiles) / len(item)
                if share >= coverage:
                    places = batch.column("places")[k].values
                    spans = [{"item_word": i, "doc_word": places[j].as_py(), "words": n} for i, j, n in tiles]
                    rows.append((doc_ids[k], item_ids[k], share, spans))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            arrays = [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.list_(TILE)), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "coverage", "tiles"])

    return cover


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8, run: int = 5) -> DataFrame:
    """``(doc_id, item_id, coverage, tiles)`` for each document that holds a benchmark item.

    An item counts as held when tiles of at least ``run`` words cover the
    share ``coverage`` of its words, in any order.  An item of fewer words is
    held where all of them stand in a row.  Words are compared without case
    and punctuation, in any script.  NULL texts and items without a word hold
    nothing.  Repeated rows are reported each.
    """
    items = stash(_items(benchmark, run), "items")
    found = stash(_item_seeds(items), "item-seeds")
    runs = [r["run"] for r in items.select("run").distinct().collect()]
    if not runs:
        return documents.sparkSession.createDataFrame([], RESULT)
    docs = stash(_stretches(documents, _bitmap(found), runs), "stretches")

    # Every tile holds a seed for each run of words in it, so a covered item shares at least this many.
    needed = F.greatest(F.ceil(F.lit(coverage) * F.size("words") / F.lit(run)), F.lit(1))
    common = found.groupBy("seed").agg(F.count("*").alias("items"))
    commonest = Window.partitionBy("item").orderBy(F.desc("items"), "seed").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        found.join(common, "seed")
        .join(items.select("item", needed.alias("needed")), "item")
        .withColumn("before", F.sum("places").over(commonest))
    )
    # Half of the shared seeds asked for may be among those left out.
    spare = F.floor(F.col("needed") / 2)
    keys = ranked.where(F.col("before") > spare).select("seed", "item", "places", (F.col("needed") - spare).alias("least"))
    pairs = (
        docs.select("doc", F.explode("seeds").alias("seed"))
        .join(keys, "seed")
        .groupBy("doc", "item")
        .agg(F.sum("places").alias("places"), F.first("least").alias("least"))
        .where("places >= least")
        .select("doc", "item")
    )
    known = items.select("item", "item_id", F.col("words").alias("item_words"), "run")
    return pairs.join(known, "item").join(docs.drop("seeds"), "doc").drop("doc", "item").mapInArrow(_tile_pairs(coverage), RESULT)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; each text is judged for itself, whatever its ``doc_id``."""
    digest = F.xxhash64("text")
    held = contaminated(documents.select(digest.alias("doc_id"), "text"), benchmark)
    held = held.select(F.col("doc_id").alias("_held")).distinct()
    return documents.join(held, digest == F.col("_held"), "left_anti")
