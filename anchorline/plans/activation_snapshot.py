"""A maintained table of each user's first app activation, merged load by load.

Activity rows arrive in loads (the rows loaded on one day).  Each load is
reduced to one row per user and upserted into the stored snapshot by user:
the earliest time wins, the latest load time is kept.  The merge is a min /
max over both sides, so re-applying a load changes nothing and a late row
with an earlier time moves the activation back.  Every step writes a new
snapshot version with the number of rows it has seen of each load day; a
later run applies the days that have grown since, whichever they are.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.functions import user_id_from_key

STATE_COLUMNS = ["user_id", "first_ts", "first_product", "last_loaded_at"]
STATE_SCHEMA = "user_id bigint, first_ts timestamp_ntz, first_product string, last_loaded_at timestamp_ntz"
OUTPUT_COLUMNS = ["user_id", "activated_on", "first_product", "last_loaded_at"]


def load_summary(activity: DataFrame) -> DataFrame:
    """One state row per user of an activity load."""
    rows = activity.select(
        user_id_from_key(F.col("user_key")).alias("user_id"), "ts", "product", "loaded_at"
    ).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return summarize(rows.select("user_id", F.struct("ts", "product").alias("_first"), "loaded_at"))


def summarize(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("user_id").agg(F.min("_first").alias("_first"), F.max("loaded_at").alias("last_loaded_at"))
    return best.select(
        "user_id",
        F.col("_first.ts").alias("first_ts"),
        F.col("_first.product").alias("first_product"),
        "last_loaded_at",
    )


def merge(snapshot: DataFrame | None, load: DataFrame) -> DataFrame:
    """Upserts a load summary into a snapshot state (both in ``STATE_COLUMNS``)."""
    if snapshot is None:
        return load
    both = snapshot.unionByName(load).select(
        "user_id", F.struct(F.col("first_ts").alias("ts"), F.col("first_product").alias("product")).alias("_first"),
        "last_loaded_at",
    ).withColumnRenamed("last_loaded_at", "loaded_at")
    return summarize(both)


def publish(state: DataFrame) -> DataFrame:
    """The snapshot as users see it."""
    return state.select("user_id", F.to_date("first_ts").alias("activated_on"), "first_product", "last_loaded_at")


def first_activation_snapshot(activity: DataFrame) -> DataFrame:
    """The snapshot after every load is merged (all loads at once)."""
    return publish(load_summary(activity))


def load_days(activity: DataFrame) -> dict[dt.date, int]:
    """Rows of each load day, in order; one entry per calendar day reaches the driver."""
    counts = activity.groupBy(F.to_date("loaded_at").alias("day")).count()
    return {r["day"]: r["count"] for r in counts.orderBy("day").collect()}


def applied_days(spark: SparkSession, folder: str) -> tuple[int, dict[dt.date, int]]:
    """The newest complete version under ``folder`` (0: none) and its rows per load day.

    A version's day counts are written last, so a version without them was
    not finished and is written again.
    """
    try:
        counts = spark.read.schema("day date, rows bigint, version int").parquet(os.path.join(folder, "days"))
        version = counts.agg(F.max("version")).first()[0]
    except Exception as err:  # no version written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        version = None
    if version is None:
        return 0, {}
    return version, {r["day"]: r["rows"] for r in counts.where(F.col("version") == version).collect()}


def maintain(
    activity: DataFrame, folder: str, days: list[dt.date] | None = None, loads_per_version: int = 1
) -> DataFrame:
    """Applies the loads that ``folder`` does not hold yet, wholly or in part, and returns the snapshot.

    A load day is applied when it has more rows than the stored snapshot has
    seen of it; ``days`` restricts the run to some days.  The merge is a min /
    max, so applying a day again changes nothing, and ``loads_per_version``
    loads can be folded into one step, which makes a first catch-up over a
    long history cheap.
    """
    spark = activity.sparkSession
    version, seen = applied_days(spark, folder)
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/state/version={version}") if version else None
    present = load_days(activity)
    pending = [d for d, rows in present.items() if rows != seen.get(d) and (days is None or d in days)]
    step = max(1, loads_per_version)
    for start in range(0, len(pending), step):
        group = pending[start : start + step]
        load = load_summary(activity.where(F.to_date("loaded_at").isin(group)))
        version += 1
        target = f"{folder}/state/version={version}"
        merge(state, load).write.mode("overwrite").parquet(target)
        seen |= {d: present[d] for d in group}
        counts = spark.createDataFrame(list(seen.items()), "day date, rows bigint")
        counts.coalesce(1).write.mode("overwrite").parquet(f"{folder}/days/version={version}")
        state = spark.read.schema(STATE_SCHEMA).parquet(target)
    if state is None:
        return publish(load_summary(activity.limit(0)))
    return publish(state)
