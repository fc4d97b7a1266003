"""Point-in-time audit: features must not change when post-anchor facts vanish.

The training set is computed twice, on the full tables and on a copy from
which every cohort user's facts dated on or after their ``t0`` are removed.
A leak of future facts into any feature shows up as a mismatch.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, Settings
from anchorline.functions import user_id_from_key, user_id_from_text
from anchorline.operators.skew import split_hot_join
from anchorline.plans import features as plans
from anchorline.session import stash
from anchorline.sources import Sources


class PointInTimeLeak(AssertionError):
    """A feature changed when facts dated on or after ``t0`` were removed."""


def _drop_after(facts: DataFrame, owner: F.Column, day: F.Column, bounds: DataFrame, key: str, settings: Settings) -> DataFrame:
    """Removes rows whose ``day`` is on or after the bound of their owner key."""
    cols = facts.columns
    tagged = facts.withColumn(key, owner)
    joined = split_hot_join(tagged, bounds, key, settings.skew, how="left")
    keep = F.col("_bound").isNull() | day.isNull() | (day < F.col("_bound"))
    return joined.where(keep).select(*cols)


def _private_events(events: DataFrame, key: F.Column, day: F.Column, links: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Cuts events that several users share at each user's own ``t0``.

    ``links`` has ``_key``, ``_uid`` and ``_bound``, the user's ``t0``, and any
    other columns.  Returns the events with a column ``_key``, and the links
    with keys to match: every user is linked to the events before their own
    ``t0``, each once, and to no later ones.

    Days are numbered from the first ``t0`` of a key on.  Events are filed under
    blocks of 1, 2, 4... days; the blocks of the binary digits of a day add up
    to all days before it.  So neither events nor links grow with the number of
    users who share a key, only with the logarithm of the days between them.
    """
    first = links.groupBy("_key").agg(F.min("_bound").alias("_first"), F.max("_bound").alias("_last"))
    digits = F.length(F.bin(F.datediff("_last", "_first") + 1))
    number = F.greatest(F.datediff(day, F.col("_first")) + 1, F.lit(0))

    def block(width: F.Column, index: F.Column) -> F.Column:
        return F.concat_ws("/", F.col("_key"), width, index)

    filed = split_hot_join(events.withColumn("_key", key), first, "_key", settings.skew, how="left")
    shifted = F.transform(F.sequence(F.lit(0), digits - 1), lambda b: F.struct(b.alias("b"), F.floor(number / F.pow(F.lit(2.0), b)).alias("i")))
    blocks = F.transform(F.filter(shifted, lambda x: x["i"] % 2 == 0), lambda x: block(x["b"], x["i"]))
    nobody = F.col("_first").isNull() | day.isNull()
    copies = filed.withColumn("_key", F.explode(F.when(nobody, F.array("_key")).otherwise(blocks))).drop("_first", "_last")

    until = F.datediff("_bound", "_first") + 1
    parts = F.transform(F.sequence(F.lit(0), digits - 1), lambda b: F.struct(b.alias("b"), F.floor(until / F.pow(F.lit(2.0), b)).alias("i")))
    own = F.transform(F.filter(parts, lambda x: x["i"] % 2 == 1), lambda x: block(x["b"], x["i"] - 1))
    return copies, links.join(first, "_key").withColumn("_key", F.explode(own)).drop("_first", "_last", "_bound")


def truncated_sources(src: Sources, cohort: DataFrame, settings: Settings = DEFAULT) -> Sources:
    """Stand-in for ``src`` in which each cohort user's facts dated on or after their ``t0`` are gone.

    Purchases and ledger rows belong to one user.  An e-mail or app event may
    reach several users through a shared contact id or device; it is gone for
    those whose ``t0`` is on or before its date and still counts for the others.
    Contacts and devices of users outside the cohort are left out.
    """
    anchors = cohort.select(F.col("user_id").alias("_uid"), F.col("t0").alias("_bound"))
    tx = _drop_after(src.tx_headers, user_id_from_key(F.col("user_key")), F.col("tx_date"), anchors, "_uid", settings)
    ledger = _drop_after(
        src.points_ledger, user_id_from_key(F.col("user_key")), F.col("tx_date"), anchors, "_uid", settings
    )

    contacts = src.contacts.where(F.col("contact_id").isNotNull()).select(
        F.lower("contact_id").alias("_key"), user_id_from_text(F.col("user_id")).alias("_uid")
    )
    contacts = stash(contacts.join(anchors, "_uid"), "audit-contacts")
    emails = {}
    for name in ("email_sent", "email_opens"):
        log = getattr(src, name)
        events, links = _private_events(log, F.lower("subscriber_key"), F.to_date("ts"), contacts, settings)
        emails[name] = events.withColumn("subscriber_key", F.col("_key")).select(*log.columns)
    bridge = links.select(F.col("_key").alias("contact_id"), F.col("_uid").cast("string").alias("user_id"))

    owners = src.devices.where(F.col("device_id").isNotNull()).select(
        F.col("device_id").alias("_key"), F.col("user_id").alias("_uid"), "platform"
    )
    owners = stash(owners.join(anchors, "_uid"), "audit-devices")
    events, links = _private_events(src.app_events, F.col("device_id"), F.col("event_date"), owners, settings)
    views = events.withColumn("device_id", F.col("_key")).select(*src.app_events.columns)
    devices = links.select(F.col("_uid").alias("user_id"), F.col("_key").alias("device_id"), "platform")
    return src.replace(tx_headers=tx, points_ledger=ledger, app_events=views, contacts=bridge, devices=devices, **emails)


def differing_rows(one: DataFrame, other: DataFrame, names: list[str], how: str, count: str) -> DataFrame:
    """``(column_name, training_rows, count)``: users whose value of a column differs between two training matrices.

    ``how`` joins the matrices and so tells which users are compared, counted
    in ``training_rows``.  A user who is missing from one matrix has NULL there.
    """
    a = one.select("user_id", *[F.col(c).alias(f"a_{c}") for c in names])
    b = other.select("user_id", *[F.col(c).alias(f"b_{c}") for c in names])
    counts = a.join(b, "user_id", how).agg(
        F.count(F.lit(1)).alias("training_rows"),
        *[F.count_if(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).alias(c) for c in names],
    )
    return counts.unpivot("training_rows", names, "column_name", count).select("column_name", "training_rows", count)


def point_in_time_audit(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Per feature column, the number of users whose value differs between the runs."""
    cohort, _ = plans.materialize_cohort(plans.training_cohort(src, settings), settings)
    full = plans.training_set(src, settings)
    cut = plans.training_set(truncated_sources(src, cohort, settings), settings)
    return differing_rows(full, cut, plans.FEATURE_COLUMNS, "full", "mismatches").drop("training_rows")


def late_load_impact(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Per training column, the training rows that change when only rows loaded before the cutoff are used.

    Purchases and app activity carry their load time.  Late activity changes
    labels and anchors, and so features of every kind.  All users of the full
    training set are compared, also those left with too few purchases to be in
    it without the late rows; users who would only then be in it are not.
    """
    midnight = F.lit(f"{settings.training.cutoff.isoformat()} 00:00:00").cast("timestamp_ntz")
    in_time = {name: getattr(src, name).where(F.col("loaded_at") < midnight) for name in ("tx_headers", "app_activity")}
    everyone = replace(settings, training=replace(settings.training, min_tx=None))
    names = [c for c in plans.TRAINING_COLUMNS if c != "user_id"]
    full = plans.training_set(src, settings)
    return differing_rows(full, plans.training_set(src.replace(**in_time), everyone), names, "left", "changed")


def assert_no_leak(audit: DataFrame) -> None:
    """Fails when any feature column has a mismatch."""
    bad = audit.where(F.col("mismatches") != 0).collect()
    if bad:
        detail = ", ".join(f"{r.column_name}={r.mismatches}" for r in bad)
        raise PointInTimeLeak(f"features depend on facts dated on or after t0: {detail}")
