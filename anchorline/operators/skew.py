"""Joins and row expansion that stay balanced when one key holds many rows.

Aggregations are skew-safe in Spark on their own: partial aggregation folds a
hot key to one row per map task before the shuffle.  Joins are not: every row
of a hot key lands in one reduce task.  ``split_hot_join`` therefore finds the
hottest keys of the fact side, at most one per shuffle partition, joins their
rows with a broadcast of the matching dimension rows (so few that the broadcast
has a proven size bound) and joins all other rows with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import SkewParams


def hot_keys(facts: DataFrame, key: str, params: SkewParams) -> list:
    """The largest keys of ``min_rows`` rows or more, at most one per shuffle partition.

    With ``n`` partitions, a key that is not among the ``n`` largest holds at
    most one ``n``-th of all rows: the share of a partition, which one task
    handles anyway.  One aggregation pass over ``facts``.
    """
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    top = counts.where(F.col("_rows") >= params.min_rows)
    rows = top.orderBy(F.col("_rows").desc(), F.col(key)).limit(partitions).collect()
    return [r[0] for r in rows]


def split_hot_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    params: SkewParams,
    how: str = "inner",
    hot: list | None = None,
) -> DataFrame:
    """``facts.join(dim, key, how)`` with hot keys of ``facts`` broadcast-joined.

    ``dim`` must have few rows per ``key`` (one, or one per date of a
    backfill), which bounds the broadcast part by the number of hot keys.  Without hot keys this is the
    plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    hot = hot_keys(facts, key, params) if hot is None else hot
    if not hot:
        return facts.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    cold_part = facts.where(~is_hot | F.col(key).isNull()).join(dim, key, how)
    dim_hot = dim.where(is_hot)
    hot_part = facts.where(is_hot).join(F.broadcast(dim_hot), key, how)
    return cold_part.unionByName(hot_part)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 1 << 16) -> DataFrame:
    """Repeats each row ``count_col`` times, adding a 1-based ``_copy`` index.

    Large counts are first cut into chunks of at most ``chunk`` copies that are
    spread over partitions, so a row repeated billions of times is expanded
    by many tasks instead of one.
    """
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk)) - 1)))
    big = chunks.where(n > chunk).repartition("_chunk", count_col)
    small = chunks.where(n <= chunk)
    lo = F.col("_chunk") * F.lit(chunk) + 1
    hi = F.least(n, (F.col("_chunk") + 1) * F.lit(chunk))
    return (
        small.unionByName(big)
        .withColumn("_copy", F.explode(F.sequence(lo, hi)))
        .drop("_chunk")
    )
