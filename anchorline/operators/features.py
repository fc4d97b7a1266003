"""Per-user feature groups, each computed only from facts dated before ``t0``.

Every group takes the cohort ``(user_id, t0, ...)`` and returns one row per
user and ``t0`` with at least one qualifying fact; a user may have several
anchors.  Facts are reduced to a
bounded grain (user and day, key and day, device) *before* they meet the
cohort, so a user, key or device holding a large share of all rows adds at
most one row per day to the cohort join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import Vocabulary
from anchorline.functions import (
    canonical_payment,
    event_gate,
    is_peak_hour,
    iso_weekday,
    round_ratio,
    user_id_from_key,
    user_id_from_text,
)


KEYS = ["user_id", "t0"]


def _anchor(cohort: DataFrame) -> DataFrame:
    return cohort.select(*KEYS)


# ---------------------------------------------------------------- purchases


def transaction_features(tx_before: DataFrame, vocab: Vocabulary, trailing_months=(1, 3, 6)) -> DataFrame:
    """Counts, trailing counts, spend, tickets, time shares and cross-sell.

    Distinct purchase counts use ids; sums, means and shares use rows.  The
    aggregation runs in two additive steps, first per ``(user, tx_id)`` and
    then per user, instead of one aggregate with seven distinct counts
    (which Spark would plan as an Expand that copies each row eight times).
    """
    fuel = F.col("category") == F.lit(vocab.fuel_label)
    store = F.col("category") == F.lit(vocab.store_label)
    weekend = iso_weekday(F.col("tx_date")) >= 6
    per_tx = tx_before.groupBy("user_id", "t0", "tx_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fuel).alias("fuel_rows"),
        F.count_if(store).alias("store_rows"),
        F.max("tx_date").alias("last_day"),
        F.sum("amount").alias("spend"),
        F.sum(F.when(fuel, F.col("amount"))).alias("spend_fuel"),
        F.sum(F.when(store, F.col("amount"))).alias("spend_store"),
        F.count(F.when(fuel, F.col("amount"))).alias("n_fuel"),
        F.count(F.when(store, F.col("amount"))).alias("n_store"),
        F.count_if(weekend).alias("weekend_rows"),
        F.count_if(is_peak_hour(F.col("ts"), vocab)).alias("peak_rows"),
    )
    has_id = F.col("tx_id").isNotNull()
    trailing = [
        F.count_if(has_id & (F.col("last_day") > F.add_months(F.col("t0"), -m))).alias(f"tx_{m}m")
        for m in trailing_months
    ]
    denominator = F.sum(F.when(has_id, F.col("rows")))
    return per_tx.groupBy(*KEYS).agg(
        F.count_if(has_id).alias("tx"),
        F.count_if(has_id & (F.col("fuel_rows") > 0)).alias("tx_fuel"),
        F.count_if(has_id & (F.col("store_rows") > 0)).alias("tx_store"),
        *trailing,
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend"),
        F.sum("spend_fuel").alias("spend_fuel"),
        F.sum("spend_store").alias("spend_store"),
        round_ratio(F.sum("spend_fuel"), F.sum("n_fuel"), 0).alias("avg_ticket_fuel"),
        round_ratio(F.sum("spend_store"), F.sum("n_store"), 0).alias("avg_ticket_store"),
        round_ratio(F.sum("weekend_rows"), denominator, 3).alias("weekend_share"),
        round_ratio(F.sum("peak_rows"), denominator, 3).alias("peak_share"),
        ((F.sum("fuel_rows") > 0) & (F.sum("store_rows") > 0)).cast("int").alias("cross_sell"),
    )


def purchase_cadence(tx_before: DataFrame) -> DataFrame:
    """Mean gap in days between a user's successive purchase days before ``t0``.

    Gaps are per raw key: two spellings of one user's key keep separate
    sequences.  The gaps of a key add up to the days between its first and
    last purchase day, so no rows need sorting.  Rounded to 2 places, halves
    away from zero; NULL for users with a single purchase day per key.
    """
    per_key = tx_before.groupBy(*KEYS, "user_key").agg(
        F.datediff(F.max("tx_date"), F.min("tx_date")).alias("span"),
        (F.countDistinct("tx_date") - 1).alias("gaps"),
    )
    return per_key.groupBy(*KEYS).agg(round_ratio(F.sum("span"), F.sum("gaps"), 2).alias("avg_gap_days"))


def preferred_payment(tx_before: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Raw tender with the most distinct purchases before ``t0``, then folded.

    NULL is a tender of its own.  Ties go to the smallest tender by code
    points, NULL last.  Ranking happens on raw spellings, before folding.
    """
    per_tender = tx_before.groupBy(*KEYS, "payment").agg(F.countDistinct("tx_id").alias("n"))
    rank = F.struct((-F.col("n")).alias("k"), F.col("payment").isNull().alias("z"), F.col("payment").alias("p"))
    best = per_tender.groupBy(*KEYS).agg(F.min(rank).alias("best"))
    return best.select(*KEYS, canonical_payment(F.col("best.p"), vocab).alias("preferred_payment"))


# ---------------------------------------------------------------- points


def points_balance(ledger: DataFrame, cohort: DataFrame, before: dt.date | None = None) -> DataFrame:
    """Sum of ledger amounts dated before each cohort user's ``t0``.

    No lower date bound; NULL dates never count; NULL amounts are ignored;
    0 when every amount is NULL.  Movements are first summed per user and
    day, so the cohort join sees at most one row per user and day.
    """
    rows = ledger.select(
        user_id_from_key(F.col("user_key")).alias("user_id"), "tx_date", "amount"
    ).where(F.col("user_id").isNotNull() & F.col("tx_date").isNotNull())
    if before is not None:
        rows = rows.where(F.col("tx_date") < F.lit(before))
    daily = rows.groupBy("user_id", "tx_date").agg(F.sum("amount").alias("amount"))
    kept = daily.join(_anchor(cohort), "user_id").where(F.col("tx_date") < F.col("t0"))
    return kept.groupBy(*KEYS).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("points"))


# ---------------------------------------------------------------- e-mail


def email_event_log(
    sent: DataFrame,
    opens: DataFrame,
    vocab: Vocabulary,
    before: dt.date | None = None,
) -> DataFrame:
    """Send and open events stacked as ``(source, subscriber_key, event_day)``.

    Keeps sends whose type is exactly the send type and opens whose type is
    exactly the open type, with a key and (when ``before`` is given) a time
    before midnight of ``before``.  Keys are lower-cased; repeats are kept.
    """

    def part(df: DataFrame, event_type: str, tag: str) -> DataFrame:
        cond = (F.col("event_type") == F.lit(event_type)) & F.col("subscriber_key").isNotNull()
        if before is not None:
            midnight = F.lit(f"{before.isoformat()} 00:00:00").cast("timestamp_ntz")
            cond = cond & (F.col("ts") < midnight)
        return df.where(cond).select(
            F.lit(tag).alias("source"),
            F.lower("subscriber_key").alias("subscriber_key"),
            F.to_date("ts").alias("event_day"),
        )

    return part(sent, vocab.email_sent_type, "sent").unionByName(part(opens, vocab.email_open_type, "open"))


def contact_identity_map(contacts: DataFrame) -> DataFrame:
    """Lower-cased contact id to user: ``(contact_key, user_id, links)``.

    ``links`` counts contributing contact rows, repeats and case variants
    included; each one credits an e-mail event once more.
    """
    return (
        contacts.select(
            F.lower("contact_id").alias("contact_key"), user_id_from_text(F.col("user_id")).alias("user_id")
        )
        .where(F.col("contact_key").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("contact_key", "user_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def user_email_days(log: DataFrame, contacts: DataFrame) -> DataFrame:
    """Resolved e-mail counts per ``(user_id, event_day)``.

    Events are counted per key and day before the contact join, and each
    match is weighted by the number of contact rows behind it, which equals
    matching every event with every contact row.
    """
    per_key = log.groupBy("subscriber_key", "event_day").agg(
        F.count_if(F.col("source") == "sent").alias("sent"),
        F.count_if(F.col("source") == "open").alias("opened"),
    )
    bridge = contact_identity_map(contacts).withColumnRenamed("contact_key", "subscriber_key")
    matched = per_key.join(bridge, "subscriber_key")
    return matched.groupBy("user_id", "event_day").agg(
        F.sum(F.col("sent") * F.col("links")).alias("sent"),
        F.sum(F.col("opened") * F.col("links")).alias("opened"),
    )


def email_engagement(log: DataFrame, contacts: DataFrame, cohort: DataFrame) -> DataFrame:
    """E-mails sent to and opened by each cohort user on days before ``t0``."""
    kept = user_email_days(log, contacts).join(_anchor(cohort), "user_id").where(
        F.col("event_day") < F.col("t0")
    )
    return kept.groupBy(*KEYS).agg(
        F.sum("sent").alias("emails_sent"), F.sum("opened").alias("emails_opened")
    )


# ---------------------------------------------------------------- app content


def device_first_views(events: DataFrame, vocab: Vocabulary, before: dt.date | None = None) -> DataFrame:
    """First day each device viewed gated content, overall and per content kind."""
    name = F.col("event_name")
    day = F.col("event_date")
    cond = event_gate(name, vocab) & day.isNotNull()
    if before is not None:
        cond = cond & (day < F.lit(before))
    return events.where(cond).groupBy("device_id").agg(
        F.min(day).alias("first_any"),
        F.min(F.when(name.contains(vocab.catalog_marker), day)).alias("first_catalog"),
        F.min(F.when(name.contains(vocab.promo_marker), day)).alias("first_promo"),
        F.min(F.when(name.contains(vocab.coupon_marker), day)).alias("first_coupons"),
    )


def device_owners(devices: DataFrame) -> DataFrame:
    """Distinct ``(device_id, user_id)`` links with a device id."""
    return devices.where(F.col("device_id").isNotNull()).select("device_id", "user_id").distinct()


def content_exposure(
    events: DataFrame,
    devices: DataFrame,
    cohort: DataFrame,
    vocab: Vocabulary,
    before: dt.date | None = None,
    split_join=None,
) -> DataFrame:
    """Whether a cohort user saw catalog, promo or coupon screens before ``t0``.

    A shared device credits every owner.  Each device is first reduced to the
    first day it showed each kind of content, so the condition "some view
    before ``t0``" becomes "first view before ``t0``".  ``split_join`` joins
    device links (which may hold one very shared device) to the per-device
    row; by default a plain join.
    """
    firsts = device_first_views(events, vocab, before)
    owners = device_owners(devices)
    linked = split_join(owners, firsts, "device_id") if split_join else owners.join(firsts, "device_id")
    per_user = linked.groupBy("user_id").agg(
        F.min("first_any").alias("first_any"),
        F.min("first_catalog").alias("first_catalog"),
        F.min("first_promo").alias("first_promo"),
        F.min("first_coupons").alias("first_coupons"),
    )
    t0 = F.col("t0")

    def flag(c: str) -> F.Column:
        return F.coalesce((F.col(c) < t0).cast("int"), F.lit(0))

    return (
        per_user.join(_anchor(cohort), "user_id")
        .where(F.col("first_any") < t0)
        .select(
            *KEYS,
            flag("first_catalog").alias("saw_catalog"),
            flag("first_promo").alias("saw_promo"),
            flag("first_coupons").alias("saw_coupons"),
        )
    )
