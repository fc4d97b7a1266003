"""Uniform random shards of exactly equal row counts.

A uniform permutation of all rows, cut into shards, sends a hypergeometric
number of rows from each input partition to each shard.  Those counts are
drawn first (one small matrix), each partition then deals its rows out in
random order by its own counts, and each shard permutes what it received.
No row has to know more than its own place, and every shard has its exact size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorline.session import stash


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken without replacement; for populations of any size.

    Inverts the distribution from the ratios of neighbouring probabilities,
    over 40 standard deviations around the mode (beyond lies less than a
    double can hold).
    """
    low, high = max(0, draws - bad), min(draws, good)
    total = good + bad
    if low == high:
        return low
    mode = (draws + 1) * (good + 1) // (total + 2)
    reach = 40 + int(40 * (draws * good / total * bad / total) ** 0.5)
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=float)
    up = np.log(good - k[:-1]) + np.log(draws - k[:-1]) - np.log(k[1:]) - np.log(bad - draws + k[1:])
    logs = np.concatenate([[0.0], np.cumsum(up)])
    cumulative = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(cumulative, rng.random() * cumulative[-1], "right"), len(k) - 1)])


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by at most one."""
    rng = np.random.default_rng(seed)
    total = sum(sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(sizes), shards), np.int64)
    for part, size in enumerate(sizes):
        left = sum(room)
        for s in range(shards):
            left -= room[s]
            drawn = hypergeometric(rng, room[s], left, size)
            matrix[part, s] = drawn
            room[s] -= drawn
            size -= drawn
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 11, block_rows: int = 2_000) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard, from 0 without gaps.

    Every row is kept once, repeated rows and rows of NULLs included; shard
    sizes differ by at most one.  Input columns named ``shard`` or ``slot``
    are replaced.  An empty table gives an empty result.  The input is first
    written to the checkpoint folder, so a task that runs again deals the
    same rows in the same way.  Only one row count per input partition
    reaches the driver.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    kept = rows.drop("shard", "slot")
    placed = stash(kept.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), place.alias("place")), "dealt")
    sizes = {r["part"]: r["count"] for r in placed.groupBy("part").count().collect()}
    parts = sorted(sizes)
    matrix = dict(zip(parts, communication_matrix([sizes[p] for p in parts], shards, seed), strict=True))

    @F.pandas_udf("int")
    def deal(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        dealt, order = None, None
        for part, at in batches:
            out = np.empty(len(part), np.int32)
            for p in part.unique():
                if p != dealt:
                    targets = np.repeat(np.arange(shards, dtype=np.int32), matrix[p])
                    dealt, order = p, np.random.default_rng([seed, int(p)]).permutation(targets)
                mine = (part == p).to_numpy()
                out[mine] = order[at[mine].to_numpy()]
            yield pd.Series(out)

    # A shard is permuted in blocks of random rows, so that no task holds a whole shard.
    blocks = max(1, sum(sizes.values()) // (shards * block_rows))
    key = F.xxhash64(F.lit(seed), "part", "place")
    dealt = placed.withColumn("shard", deal("part", "place")).withColumn("key", key).withColumn("block", F.pmod("key", F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "part", "place"))
    return (
        dealt.withColumn("inside", inside)
        .join(offsets, ["shard", "block"])
        .select("row.*", "shard", (F.col("before") + F.col("inside") - 1).alias("slot"))
    )
