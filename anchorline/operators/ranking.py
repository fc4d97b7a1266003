"""Global ranks without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task.  The
rank of a value is instead computed as 1 + the number of rows with a smaller
value: distinct values are counted (an aggregation), range-partitioned and
prefix-summed within each partition, and each partition's offset comes from
a table with one row per partition, which is the only part broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, SkewParams
from anchorline.operators.skew import split_hot_join
from anchorline.session import stash


def global_rank(df: DataFrame, value: str, out: str, descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the SQL ``RANK()`` of ``value`` over all rows (ties share the lowest rank).

    ``value`` must be non-NULL.  ``partitions`` sets the number of ranges
    (default: the session's shuffle partition count).
    """
    key = (-F.col(value)) if descending else F.col(value)
    return rank_by(df, key, out, partitions)


def rank_by(
    df: DataFrame, key: F.Column, out: str, partitions: int | None = None, skew: SkewParams = DEFAULT.skew
) -> DataFrame:
    """Adds ``out``: 1 + the number of rows whose ``key`` is smaller (ascending rank).

    ``key`` is any orderable, non-NULL expression, for instance a struct
    that adds a tie-break.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(key.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    # Written to the shared checkpoint folder, so both uses below (and any
    # retried task) see the same range assignment.
    ranged = stash(counts.repartitionByRange(parts, "_v").withColumn("_p", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "_cum",
        F.sum("_n").over(Window.partitionBy("_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)),
    )
    totals = ranged.groupBy("_p").agg(F.sum("_n").alias("_t"))
    # One row per range partition: a fixed, small table.
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_p", "_off")
    ranks = local.join(F.broadcast(offsets), "_p").select(
        "_v", (F.col("_off") + F.col("_cum") - F.col("_n") + 1).alias(out)
    )
    keyed = df.withColumn("_v", key)
    # ``ranks`` is unique per value.  Broadcast it when its counted size is
    # within the bound; otherwise a value shared by many rows is split off.
    if ranged.count() <= skew.broadcast_rows:
        return keyed.join(F.broadcast(ranks), "_v").drop("_v")
    return split_hot_join(keyed, ranks, "_v", skew).drop("_v")


def rank_columns(
    df: DataFrame,
    specs: dict[str, tuple[str, bool]],
    partitions: int | None = None,
    skew: SkewParams = DEFAULT.skew,
) -> DataFrame:
    """Adds one SQL ``RANK()`` column per entry of ``specs`` in a single pass.

    ``specs`` maps an output column to ``(integer column, descending)``.  The
    value counts of all columns are stacked as (metric, value) and share one
    range partitioning; offsets restart per metric.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    metrics = list(specs)

    def oriented(col: str, desc: bool) -> F.Column:
        value = F.col(col).cast("bigint")
        return -value if desc else value

    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_m"), oriented(col, desc).alias("_v"))
                    for i, (col, desc) in enumerate(specs.values())
                ]
            )
        ).alias("_s")
    ).select("_s._m", "_s._v")
    counts = stacked.groupBy("_m", "_v").agg(F.count(F.lit(1)).alias("_n"))
    ranged = stash(counts.repartitionByRange(parts, "_m", "_v").withColumn("_p", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "_cum",
        F.sum("_n").over(Window.partitionBy("_p", "_m").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)),
    )
    totals = ranged.groupBy("_m", "_p").agg(F.sum("_n").alias("_t"))
    # One row per metric and range partition: a fixed, small table.
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_t").over(Window.partitionBy("_m").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_m", "_p", "_off")
    ranks = local.join(F.broadcast(offsets), ["_m", "_p"]).select(
        "_m", "_v", (F.col("_off") + F.col("_cum") - F.col("_n") + 1).alias("_rank")
    )
    small = ranged.count() <= skew.broadcast_rows
    out = df
    for i, name in enumerate(metrics):
        col, desc = specs[name]
        lookup = ranks.where(F.col("_m") == i).select(F.col("_v").alias(f"_v{i}"), F.col("_rank").alias(name))
        keyed = out.withColumn(f"_v{i}", oriented(col, desc))
        if small:
            out = keyed.join(F.broadcast(lookup), f"_v{i}").drop(f"_v{i}")
        else:
            out = split_hot_join(keyed, lookup, f"_v{i}", skew).drop(f"_v{i}")
    return out
