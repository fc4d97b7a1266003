"""Helpers shared by the corpus operators: running totals and vectorised word hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anchorline.session import stash


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def running_total(df: DataFrame, value: str, order: Sequence[str], name: str, groups: Sequence[str] = ()) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the group up to and including this one.

    Rows are range-partitioned by group and order, summed inside each range,
    and shifted by the totals of the ranges before it, so that a group of any
    size is spread over many tasks.  Group columns must not be NULL.
    """
    ranged = stash(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    upto = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and range.
    offsets = (
        ranged.groupBy(*groups, "_range")
        .agg(F.sum(value).alias("_total"))
        .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .drop("_total")
    )
    return (
        ranged.withColumn(name, F.sum(value).over(upto))
        .join(offsets, [*groups, "_range"])
        .withColumn(name, F.col(name) + F.col("_before"))
        .drop("_range", "_before")
    )


# Byte classes: separators become a blank, everything else stays.
WHITE_SPACE = bytes([9, 10, 11, 12, 13])
WORDS = np.frombuffer(bytes.maketrans(WHITE_SPACE, b" " * 5), np.uint8)
# The same with ASCII letters lower-cased and ASCII punctuation separating words.
_PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_UPPER = bytes(range(65, 91))
PLAIN_WORDS = np.frombuffer(bytes.maketrans(_PUNCTUATION + _UPPER, b" " * len(_PUNCTUATION) + _UPPER.lower()), np.uint8)
IS_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(_PUNCTUATION, np.uint8))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_blocks(column: pa.Array, block_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts of about ``block_bytes`` bytes.

    Yields the index of the first text, the bytes of the run and the byte
    offset of each of its texts, with the end as last entry.  NULL is empty.
    """
    if not len(column):
        return
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(
    data: np.ndarray, bounds: np.ndarray, classes: np.ndarray, split_punctuation: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of a text block, and the word offset of each text.

    With ``split_punctuation``, runs of ASCII punctuation are words of their own.
    """
    text = classes[data]
    solid = text != 32
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    if split_punctuation:
        mark = IS_PUNCTUATION[text]
        starts[1:] |= solid[1:] & (mark[1:] != mark[:-1])
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    starts[firsts] = solid[firsts]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = np.flatnonzero(solid)
    heads = np.searchsorted(inside, at)
    lengths = np.diff(heads, append=len(inside))
    place = inside - np.repeat(at, lengths)
    hashes = np.add.reduceat(_BYTE_VALUES[text[inside]] * _powers(_BASE, int(lengths.max()))[place], heads)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(29)
    return hashes, np.searchsorted(at, bounds)


def hash_grams(words: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hash of the ``n`` words that start at each position (none if there are fewer)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    grams = (sums[n:] - sums[:-n]) * _powers(_INVERSE, len(words) - n + 1)
    grams ^= grams >> np.uint64(31)
    return grams
