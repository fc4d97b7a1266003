"""Structured Streaming jobs over the source feeds.

Each job reads one or two feeds as streams (any streaming DataFrame with the
table's schema, for instance ``spark.readStream.schema(...).parquet(dir)``),
keeps its state in the query's checkpoint, and maintains an output table at a
given path.  ``run`` starts a query and waits until every available input is
processed; started again with the same checkpoint, it resumes where it
stopped without losing or double counting rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anchorline.config import DEFAULT, Vocabulary
from anchorline.functions import event_gate, in_scope, month_start, user_id_from_key, wall_micros, wall_timestamp
from anchorline.sources import SCHEMAS
from anchorline.streaming import changelog


@dataclass(frozen=True)
class StoredTable:
    """How a stream job stores rows: the newest per key where it has ``keys``, else all that were ever appended."""

    schema: str
    keys: tuple[str, ...] = ()
    sort_by: str | None = None
    folder: str = ""

    def path(self, root: str) -> str:
        return os.path.join(root, self.folder) if self.folder else root

    def read_current(self, spark: SparkSession, root: str) -> DataFrame:
        return changelog.read_current(spark, self.path(root), list(self.keys), self.schema)

    def files(self, spark: SparkSession, root: str) -> int:
        return changelog.data_files(spark, self.path(root), self.schema)

    def compact(self, spark: SparkSession, root: str) -> bool:
        return changelog.compact(spark, self.path(root), self.schema, list(self.keys), self.sort_by)


FIRST_ACTIVATION = StoredTable("user_id bigint, activated_on date, rows bigint", ("user_id",))
POINTS_BALANCE = StoredTable("user_id bigint, balance bigint, movements bigint, last_movement date", ("user_id",))
EMAIL_JOBS = StoredTable("job_id bigint, sends bigint, opens bigint, bounces bigint", ("job_id",))
DEVICE_VIEWS = StoredTable(
    "event_date date, device_id string, views bigint, catalog bigint, coupon bigint, promo bigint", ("event_date", "device_id")
)
PURCHASE_ROWS = StoredTable(
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["tx_headers"].fields) + ", row_month date",
    sort_by="row_month",
)
SITE_DAYS = StoredTable("tx_date date, site string, spend bigint, purchases bigint", ("tx_date", "site"), folder="days")
# The purchases behind the totals; only the stream itself reads them.
SITE_PURCHASES = StoredTable(PURCHASE_ROWS.schema, sort_by="row_month", folder="purchases")
ACTIVITY_PARTS = StoredTable("user_id bigint, slot bigint, start bigint, end bigint, events bigint, products array<string>")

# What each job stores; the first table is the one that its readers open.
STORED = {
    "stream_first_activation": (FIRST_ACTIVATION,),
    "stream_tx_dedup": (PURCHASE_ROWS,),
    "stream_daily_site_spend": (SITE_DAYS, SITE_PURCHASES),
    "stream_email_job_counts": (EMAIL_JOBS,),
    "stream_points_balance": (POINTS_BALANCE,),
    "stream_activity_sessions": (ACTIVITY_PARTS,),
    "stream_gated_event_counts": (DEVICE_VIEWS,),
}


def compact(spark: SparkSession, job: str, path: str) -> tuple[int, int]:
    """Compacts what ``job`` has stored at ``path``; returns the files that a reader opens before and after.

    Readers and the stream itself may go on meanwhile.
    """
    tables = STORED[job]
    before = tables[0].files(spark, path)
    for table in tables:
        table.compact(spark, path)
    return before, tables[0].files(spark, path)


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Streams the Parquet files landing in ``folder`` (or its subfolders) with ``table``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def _upsert(df: DataFrame, path: str, checkpoint: str, writer=None) -> StreamingQuery:
    return run(
        df.writeStream.outputMode("update")
        .foreachBatch(writer or changelog.upsert_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- first activation


def first_activation_updates(activity: DataFrame) -> DataFrame:
    """Running first activation day and row count per user.

    No watermark: a row is never dropped for arriving late, whatever its
    delay; state holds one row per user.
    """
    rows = activity.select(user_id_from_key(F.col("user_key")).alias("user_id"), "ts").where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    )
    return rows.groupBy("user_id").agg(
        F.min(F.to_date("ts")).alias("activated_on"), F.count(F.lit(1)).alias("rows")
    )


def stream_first_activation(activity: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return _upsert(first_activation_updates(activity), path, checkpoint)


def read_first_activation(spark: SparkSession, path: str) -> DataFrame:
    return FIRST_ACTIVATION.read_current(spark, path)


# ---------------------------------------------------------------- points balance


def points_balance_updates(ledger: DataFrame) -> DataFrame:
    """Running balance, movement count and latest movement day per user."""
    rows = ledger.select(user_id_from_key(F.col("user_key")).alias("user_id"), "tx_date", "amount").where(
        F.col("user_id").isNotNull()
    )
    return rows.groupBy("user_id").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("balance"),
        F.count(F.lit(1)).alias("movements"),
        F.max("tx_date").alias("last_movement"),
    )


def stream_points_balance(ledger: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return _upsert(points_balance_updates(ledger), path, checkpoint)


def read_points_balance(spark: SparkSession, path: str) -> DataFrame:
    return POINTS_BALANCE.read_current(spark, path)


# ---------------------------------------------------------------- e-mail jobs


def email_job_updates(sent: DataFrame, opens: DataFrame, vocab: Vocabulary = DEFAULT.vocabulary) -> DataFrame:
    """Running sends, opens and bounces per send job from the two feeds."""
    both = sent.select("job_id", "event_type", F.lit("sent").alias("feed")).unionByName(
        opens.select("job_id", "event_type", F.lit("open").alias("feed"))
    )
    is_sent = F.col("feed") == "sent"
    return both.groupBy("job_id").agg(
        F.count_if(is_sent & (F.col("event_type") == vocab.email_sent_type)).alias("sends"),
        F.count_if(~is_sent & (F.col("event_type") == vocab.email_open_type)).alias("opens"),
        F.count_if(is_sent & (F.col("event_type") == vocab.email_bounce_type)).alias("bounces"),
    )


def stream_email_job_counts(sent: DataFrame, opens: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return _upsert(email_job_updates(sent, opens), path, checkpoint)


def read_email_job_counts(spark: SparkSession, path: str) -> DataFrame:
    return EMAIL_JOBS.read_current(spark, path)


# ---------------------------------------------------------------- gated app events


def gated_event_updates(events: DataFrame, vocab: Vocabulary = DEFAULT.vocabulary) -> DataFrame:
    """Running gated views per (day, device), with the per-kind counts.

    Kept per device so the daily distinct device count stays exact: the
    daily row is the sum over the day's devices.
    """
    name = F.col("event_name")
    rows = events.where(event_gate(name, vocab) & F.col("event_date").isNotNull())
    return rows.groupBy("event_date", "device_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(name.contains(vocab.catalog_marker)).alias("catalog"),
        F.count_if(name.contains(vocab.coupon_marker)).alias("coupon"),
        F.count_if(name.contains(vocab.promo_marker)).alias("promo"),
    )


def stream_gated_event_counts(events: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return _upsert(gated_event_updates(events), path, checkpoint)


def read_gated_event_counts(spark: SparkSession, path: str) -> DataFrame:
    per_device = DEVICE_VIEWS.read_current(spark, path)
    return per_device.groupBy("event_date").agg(
        F.sum("views").alias("views"),
        F.count("device_id").alias("devices"),
        F.sum("catalog").alias("catalog"),
        F.sum("coupon").alias("coupon"),
        F.sum("promo").alias("promo"),
    )


# ---------------------------------------------------------------- purchase dedup


def new_rows(batch: DataFrame, path: str, batch_id: int, month: str) -> DataFrame:
    """The distinct purchase rows of ``batch`` that no earlier batch has stored at ``path``.

    Exact repeats share every column, so only the stored rows of the months
    that the batch touches (by the date or time column ``month``) are read.
    Rows of any age are accepted.
    """
    cols = batch.columns
    fresh = batch.distinct().withColumn("row_month", month_start(F.to_date(month)))
    # One value per calendar month touched by the batch.
    months = [r[0] for r in fresh.select("row_month").distinct().collect()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fresh.schema.fields)
    stored = changelog.read_changes(batch.sparkSession, path, batch_id, schema)
    known = stored.where(F.col("row_month").isin(months)).select(*[F.col(c).alias(f"_{c}") for c in cols])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cols])
    return fresh.join(known, same, "left_anti")


def stream_tx_dedup(tx: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Appends each distinct purchase row once, whenever it arrives, partitioned by load month."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(new_rows(batch, path, batch_id, "loaded_at"), path, batch_id, ["row_month"])

    return _upsert(tx, path, checkpoint, writer=write)


def read_tx_dedup(spark: SparkSession, path: str) -> DataFrame:
    return changelog.read_batches(spark, path, PURCHASE_ROWS.schema).drop("row_month", "batch_id")


# ---------------------------------------------------------------- daily site spend


def stream_daily_site_spend(
    tx: DataFrame, path: str, checkpoint: str, vocab: Vocabulary = DEFAULT.vocabulary
) -> StreamingQuery:
    """Maintains spend and purchases per (day, station); late rows update their day, however late.

    Distinct in-scope rows go to ``path/purchases``, partitioned by month of
    purchase; each batch then recomputes the (day, station) pairs it touched
    from the stored rows of those months and upserts them into ``path/days``.
    """
    purchases = os.path.join(path, "purchases")
    days = os.path.join(path, "days")
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = new_rows(batch.where(in_scope(vocab)), purchases, batch_id, "tx_date")
        changelog.write_batch(fresh, purchases, batch_id, ["row_month"])
        history = changelog.read_changes(spark, purchases, batch_id + 1, SITE_PURCHASES.schema)
        touched = history.where(F.col("batch_id") == batch_id).select(F.col("tx_date").alias("_d"), F.col("site").alias("_s")).distinct()
        months = [r[0] for r in touched.select(month_start(F.col("_d"))).distinct().collect()]
        same_pair = (F.col("tx_date") == F.col("_d")) & F.col("site").eqNullSafe(F.col("_s"))
        rows = history.where(F.col("row_month").isin(months)).join(touched, same_pair, "left_semi")
        by_purchase = rows.groupBy("tx_date", "site", "tx_id").agg(F.sum("amount").alias("amount"))
        totals = by_purchase.groupBy("tx_date", "site").agg(
            F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"), F.count("tx_id").alias("purchases")
        )
        changelog.write_batch(totals, days, batch_id)

    return _upsert(tx, path, checkpoint, writer=write)


def read_daily_site_spend(spark: SparkSession, path: str) -> DataFrame:
    return SITE_DAYS.read_current(spark, path)


# ---------------------------------------------------------------- activity sessions

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def session_parts(activity: DataFrame, gap: int = SESSION_GAP_MICROS) -> DataFrame:
    """Activity folded to one row per user and slot of ``gap`` microseconds.

    Rows of one slot always belong to one session, so this loses nothing, and
    a user adds a bounded number of rows per day.
    """
    rows = activity.select(
        user_id_from_key(F.col("user_key")).alias("user_id"), wall_micros(F.col("ts")).alias("t"), "product"
    ).where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
    return rows.groupBy("user_id", F.floor(F.col("t") / gap).alias("slot")).agg(
        F.min("t").alias("start"),
        F.max("t").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.collect_set("product").alias("products"),
    )


def sessions(parts: DataFrame, gap: int = SESSION_GAP_MICROS) -> DataFrame:
    """One row per session from the ``session_parts`` of any number of batches."""

    def fold(groups: GroupedData) -> DataFrame:
        return groups.agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("events").alias("events"),
            F.array_distinct(F.flatten(F.collect_set("products"))).alias("products"),
        )

    by_time = Window.partitionBy("user_id").orderBy("slot")
    idle = F.col("start") - F.lag("end").over(by_time)
    slots = fold(parts.groupBy("user_id", "slot")).withColumn("breaks", (idle > gap).cast("int"))
    numbered = slots.withColumn("session", F.sum(F.coalesce("breaks", F.lit(0))).over(by_time))
    return fold(numbered.groupBy("user_id", "session")).select(
        "user_id",
        wall_timestamp(F.col("start")).alias("session_start"),
        wall_timestamp(F.col("end")).alias("session_end"),
        "events",
        F.size("products").cast("bigint").alias("products"),
    )


def stream_activity_sessions(activity: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Appends each batch's ``session_parts``; they add up in any order, so no state is kept."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(session_parts(batch), path, batch_id)

    return _upsert(activity, path, checkpoint, writer=write)


def read_activity_sessions(spark: SparkSession, path: str) -> DataFrame:
    return sessions(changelog.read_batches(spark, path, ACTIVITY_PARTS.schema))
