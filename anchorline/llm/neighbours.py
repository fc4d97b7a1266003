"""Approximate nearest neighbours by inner product, along shifted Hilbert curves.

Each curve orders all vectors by the Hilbert index of a random projection,
shifted by a random offset; near vectors tend to stand near each other on
some curve.  A query is compared with a window of rows around its place on
every curve, and the best of all windows are kept.

The window is measured, not guessed: for a bounded sample of queries the true
neighbours are found by brute force, and the window is as wide as it must be
to hold the wanted share of them.  On vectors without local structure that is
a fixed share of the table, and the search costs as much as brute force.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from anchorline.llm.common import running_total
from anchorline.session import stash


@dataclass(frozen=True)
class Curves:
    """Number of curves, dimensions and bits of each, rows per block, and how the window is measured."""

    count: int = 16
    dims: int = 8
    bits: int = 7
    block_rows: int = 4_096
    sample: int = 200
    recall: float = 0.95
    seed: int = 13


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (integers below ``2 ** bits``); at most 63 bits in all."""
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            inverted = (axis >> level & 1).astype(bool)
            swap = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    index = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> level & 1)
    return index


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has the most common length, finite components and not only zeros."""
    size = vectors.agg(F.mode(F.when(F.size("embedding") > 0, F.size("embedding")))).first()[0]
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where((F.size("embedding") == F.lit(size)) & finite & F.exists("embedding", lambda v: v != 0))


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _window(places: DataFrame, distinct: DataFrame, curves: Curves, k: int) -> int:
    """Rows to look at on either side so that a sample of queries finds the wanted share of true neighbours."""
    chosen = distinct.where("asked").orderBy(F.xxhash64(F.lit(curves.seed), "rep"), "rep").limit(curves.sample)
    sample = chosen.select("rep", "embedding").toPandas()
    if sample.empty:
        return 0
    asked, queries = sample["rep"].to_numpy(), np.stack(sample["embedding"]).astype(float)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = queries @ np.stack(batch["embedding"]).astype(float).T
                at = _top(scores, k + 1)
                rows = np.arange(len(asked))[:, None]
                yield pd.DataFrame({"query": np.repeat(asked, at.shape[1]), "rep": batch["rep"].to_numpy()[at].ravel(), "score": scores[rows, at].ravel()})

    found = distinct.select("rep", "embedding").mapInPandas(best, "query bigint, rep bigint, score double")
    nearest = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "rep"))
    true = found.where("query <> rep").withColumn("n", nearest).where(F.col("n") <= k).select("query", "rep")
    asking = places.where("asking").select(F.col("rep").alias("query"), "curve", F.col("place").alias("from"))
    apart = F.min(F.abs(F.col("place") - F.col("from"))).alias("apart")
    gaps = true.join(places.where("not asking"), "rep").join(asking, ["query", "curve"]).groupBy("query", "rep").agg(apart)
    return gaps.agg(F.percentile("apart", F.lit(curves.recall))).first()[0] or 0


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, curves: Curves = Curves()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest inner product found for each query row.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``is_query`` marks
    the queries, which are never their own neighbour.  Equal scores rank by
    ``vec_id``.  Vectors that are NULL, zero, of an odd length or hold NULL
    or non-finite components neither ask nor answer.  Equal vectors are
    searched once and share what is found.
    """
    rows = stash(usable_vectors(vectors).select("vec_id", "embedding", is_query.alias("asked")), "vectors")
    # Of equal vectors, the k + 1 smallest ids are all that can be an answer.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    answers = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asking = rows.groupBy("embedding").agg(F.max("asked").alias("asked"))
    distinct = stash(answers.join(asking, "embedding").withColumn("rep", F.get("ids", F.lit(0))), "distinct")

    square = F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    longest, mean = distinct.agg(F.max(square), F.avg(square)).first()
    if longest is None:
        return distinct.selectExpr("rep query_id", "0 rank", "rep vec_id", "0D score").limit(0)

    def keys(embeddings: pd.Series, asks: pd.Series) -> pd.Series:
        x = np.stack(embeddings).astype(float)
        # One more component makes all candidates equally long, so that the
        # largest inner product is the smallest distance.
        rest = np.where(asks, 0.0, np.sqrt(np.maximum(0.0, longest - (x**2).sum(1))))
        x = np.hstack([x, rest[:, None]])
        spread, rng = (mean / x.shape[1]) ** 0.5 or 1.0, np.random.default_rng(curves.seed)
        indexes = []
        for _ in range(curves.count):
            axes = np.linalg.qr(rng.normal(size=(x.shape[1], min(curves.dims, x.shape[1]))))[0]
            unit = (1 + np.tanh(x @ axes / (2 * spread))) / 4 + rng.random(axes.shape[1]) / 2
            indexes.append(hilbert_index((unit * ((1 << curves.bits) - 1)).astype(int), curves.bits))
        return pd.Series(list(np.stack(indexes, 1)))

    both = distinct.withColumn("asking", F.explode(F.when(F.col("asked"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    indexed = both.select("rep", "asking", F.pandas_udf(keys, ArrayType(LongType()))("embedding", "asking").alias("keys"))
    ordered = indexed.select("rep", "asking", F.posexplode("keys").alias("curve", "key")).withColumn("one", F.lit(1))
    places = stash(running_total(ordered, "one", ["key", "rep", "asking"], "place", groups=["curve"]).drop("one", "key"), "places")

    reach = F.lit(int(np.ceil(_window(places, distinct, curves, k))))

    def block(place: Column) -> Column:
        return F.floor(place / curves.block_rows)

    wanted = F.explode(F.sequence(block(F.greatest(F.col("place") - reach, F.lit(0))), block(F.col("place") + reach)))
    placed = places.join(distinct.select("rep", "embedding"), "rep")
    held = placed.where("not asking").select("curve", block(F.col("place")).alias("block"), "rep", "embedding")
    sought = placed.where("asking").select("curve", wanted.alias("block"), "rep", "embedding")

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(block):
            ids, matrix = block["rep"].to_numpy(), np.stack(block["embedding"]).astype(float).T
            for first in range(0, len(queries), 512):
                part = queries.iloc[first : first + 512]
                scores = np.stack(part["embedding"]).astype(float) @ matrix
                at = _top(scores, k + 1)
                parts.append(pd.DataFrame({"query": np.repeat(part["rep"].to_numpy(), at.shape[1]), "rep": ids[at].ravel(), "score": np.take_along_axis(scores, at, 1).ravel()}))
        return pd.concat(parts) if parts else pd.DataFrame({"query": [], "rep": [], "score": []})

    keyed = ["curve", "block"]
    held = held.toDF(*held.columns)  # columns of its own, as both sides come from one table
    compared = sought.groupBy(keyed).cogroup(held.groupBy(keyed)).applyInPandas(compare, "query bigint, rep bigint, score double")
    merged = compared.groupBy("query", "rep").agg(F.max("score").alias("score"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    best = merged.withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1)
    copies = best.join(distinct.select("rep", "ids"), "rep").select("query", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = copies.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    lists = listed.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    queries = rows.where("asked").join(distinct.select("embedding", F.col("rep").alias("query")), "embedding").select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return queries.join(lists, "query").select("query_id", F.posexplode(others).alias("n", "hit")).select(
        "query_id", (F.col("n") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )
