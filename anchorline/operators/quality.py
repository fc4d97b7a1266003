"""Data-quality gates: key resolution, repeats, NULLs and feature drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.functions import user_id_from_key, user_id_from_text
from anchorline.sources import SCHEMAS, Sources, check_schema


def normalized_user_keys(keyed: list[DataFrame], users: DataFrame) -> DataFrame:
    """Distinct raw user keys, the user each names, and whether that user exists."""
    keys = reduce(
        lambda a, b: a.unionByName(b),
        [df.select("user_key").where(F.col("user_key").isNotNull()) for df in keyed],
    ).distinct()
    keys = keys.withColumn("user_id", user_id_from_key(F.col("user_key")))
    known = users.select("user_id", F.lit(1).alias("in_users"))
    return keys.join(known, "user_id", "left").select(
        "user_key", "user_id", F.coalesce(F.col("in_users"), F.lit(0)).alias("in_users")
    )


def _bad_key(name: str) -> F.Column | None:
    if name in ("app_activity", "tx_headers", "points_ledger"):
        k = F.col("user_key")
        return k.isNotNull() & user_id_from_key(k).isNull()
    if name == "contacts":
        k = F.col("user_id")
        return k.isNotNull() & user_id_from_text(k).isNull()
    return None


def table_quality(df: DataFrame, name: str) -> DataFrame:
    """One quality row of one table, computed in a single aggregation pass.

    Rows are grouped by all their columns first, so copies collapse in the
    map-side partial aggregation however many there are.
    """
    cols = [f.name for f in SCHEMAS[name].fields]
    bad = _bad_key(name)
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast("bigint")
    return grouped.agg(
        F.coalesce(F.sum("_n"), zero).alias("rows"),
        F.coalesce(F.sum("_n") - F.count(F.lit(1)), zero).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col(cols[0]).isNull(), F.col("_n"))), zero).alias("null_first"),
        (F.coalesce(F.sum(F.when(bad, F.col("_n"))), zero) if bad is not None else F.lit(None).cast("bigint")).alias(
            "bad_keys"
        ),
    ).select(F.lit(name).alias("table_name"), "rows", "repeated_rows", "null_first", "bad_keys")


def source_quality_report(src: Sources) -> DataFrame:
    """Quality row of each source table; fails on a missing or mistyped column."""
    parts = []
    for name in SCHEMAS:
        df = getattr(src, name)
        check_schema(name, df.schema)
        parts.append(table_quality(df, name))
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_bad_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose user key is NULL or does not parse, tagged with table and reason."""
    parts = []
    for name, df in tables.items():
        k = F.col("user_key")
        parts.append(
            df.where(k.isNull() | user_id_from_key(k).isNull()).select(
                F.lit(name).alias("table_name"),
                "user_key",
                F.when(k.isNull(), F.lit("null")).otherwise(F.lit("unparsable")).alias("reason"),
                F.to_json(F.struct(*df.columns)).alias("row"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def feature_drift(train: DataFrame, score: DataFrame) -> DataFrame:
    """Means, NULL shares and standardized mean shift of each shared numeric feature."""
    skip = {"user_id", "label", "t0", "preferred_payment"}
    names = [c for c in score.columns if c not in skip and c in train.columns]

    def long(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in names])
            ).alias("_c")
        ).select(F.col("_c.column_name").alias("column_name"), F.col("_c.v").alias("v"), F.lit(tag).alias("side"))

    both = long(train, "train").unionByName(long(score, "score"))
    is_t = F.col("side") == "train"
    is_s = F.col("side") == "score"
    agg = both.groupBy("column_name").agg(
        F.avg(F.when(is_t, F.col("v"))).alias("train_mean"),
        F.avg(F.when(is_s, F.col("v"))).alias("score_mean"),
        F.try_divide(F.count_if(is_t & F.col("v").isNull()), F.count_if(is_t)).alias("train_null_share"),
        F.try_divide(F.count_if(is_s & F.col("v").isNull()), F.count_if(is_s)).alias("score_null_share"),
        F.stddev_pop(F.when(is_t, F.col("v"))).alias("_sd"),
    )
    diff = F.try_divide(F.col("score_mean") - F.col("train_mean"), F.col("_sd"))
    return agg.select(
        "column_name",
        "train_mean",
        "score_mean",
        "train_null_share",
        "score_null_share",
        F.when(F.col("_sd") != 0, diff).alias("std_diff"),
    )
