"""Near-duplicate groups by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most two bits agree in at least six
of their eight bytes, byte by byte.  An inverted index on positional bytes
finds such pairs: the bytes are indexed in four adjacent couples, two couples
to a posting key, since two differing bits spoil two couples at most and so
leave one key in common.  Pairs from one posting list must agree in six
positional bytes before their bits are compared.

A posting list with many different fingerprints (a large family of near
copies) is not paired up.  Two fingerprints differ in at most two bits
exactly when flipping at most one bit of each can make them equal, so its
members are linked through those neighbours instead: 65 rows per fingerprint,
however large the list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from anchorline.config import DEFAULT
from anchorline.operators.identity import connected_components
from anchorline.session import stash

MAX_BITS = 2
_COUPLES = (0xFFFF, 0xFFFF << 16, 0xFFFF << 32, 0xFFFF << 48)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str | None, width: int = 3, seed: int = 42, chunk: int = 1 << 16) -> int:
    """Fingerprint of one text as a signed 64-bit number: a bit is 1 if set in over half the shingle hashes.

    Letters A-Z are lower-cased and words are split at ASCII white space.  A
    text with fewer than ``width`` words is one shingle; one without words has
    fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, ends, chunk):
        part = words[first : min(ends, first + chunk) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False)) if len(words) >= width else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    bits = np.packbits(ones * 2 > ends)
    return int(bits.view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="int64")


def fingerprint_links(prints: DataFrame, pair_limit: int = 64) -> DataFrame:
    """``(link, user_id)`` rows joining distinct fingerprints ``fp`` that differ in at most two bits.

    Posting lists of up to ``pair_limit`` fingerprints are paired, longer ones
    are linked through one-bit neighbours; both find every such pair.
    """
    masks = [_signed(a | b) for a, b in combinations(_COUPLES, 2)]
    keys = F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("couple", "bytes")
    postings = prints.select("fp", keys)
    lengths = postings.groupBy("couple", "bytes").count().where(F.col("count") > 1)
    shared = stash(postings.join(lengths, ["couple", "bytes"]), "postings")
    short = shared.where(F.col("count") <= pair_limit).drop("count")
    differing = F.col("fp").bitwiseXOR(F.col("other"))
    same_bytes = sum(
        (F.shiftrightunsigned(differing, 8 * i).bitwiseAND(255) == 0).cast("int") for i in range(8)
    )
    pairs = (
        short.join(short.withColumnRenamed("fp", "other"), ["couple", "bytes"])
        .where(F.col("fp") < F.col("other"))
        .where(same_bytes >= 8 - MAX_BITS)
        .where(F.bit_count(differing) <= MAX_BITS)
        .select("fp", "other")
        .distinct()
    )
    pair = F.concat_ws(":", F.lit("pair"), "fp", "other")
    paired = pairs.select(pair.alias("link"), F.explode(F.array("fp", "other")).alias("user_id"))
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(64)])
    crowded = shared.where(F.col("count") > pair_limit).select("fp").distinct().withColumn("flip", F.explode(flips))
    neighbours = crowded.select(
        F.concat_ws(":", F.lit("near"), F.col("fp").bitwiseXOR(F.col("flip"))).alias("link"), F.col("fp").alias("user_id")
    )
    return paired.unionByName(neighbours)


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that chains of fingerprints
    differing in at most two bits reach.  NULL and blank texts share
    fingerprint zero and are linked like any other.  A NULL ``doc_id`` keeps
    its row and never names a component unless no other row is in it.
    """
    printed = stash(documents.select("doc_id", fingerprint("text").alias("fp")), "fingerprints")
    first = stash(printed.groupBy("fp").agg(F.min("doc_id").alias("first")), "first")
    links = stash(fingerprint_links(first.select("fp")), "links")
    groups = connected_components(links, DEFAULT.skew).select(F.col("user_id").alias("fp"), "component")
    rooted = first.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = rooted.join(smallest, "component").select("fp", "component_id")
    return printed.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest ``doc_id`` stays.

    A row is known by its ``doc_id`` and the digest of its text, so texts that
    share an id, or have none, are told apart.  A NULL ``doc_id`` stays only
    where its group has no other.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("_kept"), digest.alias("_kept_text"))
    kept = near_copy_groups(documents.select(key.alias("doc_id"), "text")).select("component_id.*").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("_kept_text"))
    rows = documents.withColumn("_text", digest).join(kept, same, "left_semi")
    return rows.dropDuplicates(["doc_id", "_text"]).drop("_text")
