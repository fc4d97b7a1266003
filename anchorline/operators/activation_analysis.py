"""What leads to an app activation, and how long it takes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorline.config import SkewParams, Vocabulary
from anchorline.functions import event_gate, month_start
from anchorline.operators.activation import first_activation
from anchorline.operators.features import contact_identity_map, device_owners
from anchorline.operators.skew import split_hot_join


def activation_attribution(
    activity: DataFrame,
    contacts: DataFrame,
    opens: DataFrame,
    devices: DataFrame,
    events: DataFrame,
    vocab: Vocabulary,
    skew: SkewParams,
    lookback_days: int = 30,
) -> DataFrame:
    """Credit of each channel for the activations of each month: ``(month, channel, activations, credit)``.

    A channel counts when it touched the user on one of the ``lookback_days``
    before the activation: an opened e-mail, or a catalog, coupon or promo
    screen on one of the user's devices.  Such channels share an activation's
    credit equally; without any, the channel ``none`` has it all.

    Contact ids and devices are folded to the days of their touches before
    they meet their users, so a shared device adds one row per owner.
    """
    firsts = first_activation(activity)
    markers = {"catalog": vocab.catalog_marker, "coupon": vocab.coupon_marker, "promo": vocab.promo_marker}
    opened = opens.where((F.col("event_type") == vocab.email_open_type) & F.col("subscriber_key").isNotNull())
    mail_days = opened.groupBy(F.lower("subscriber_key").alias("contact_key")).agg(F.collect_set(F.to_date("ts")).alias("email"))
    viewed = events.where(event_gate(F.col("event_name"), vocab)).groupBy("device_id").agg(
        *[F.collect_set(F.when(F.col("event_name").contains(m), F.col("event_date"))).alias(c) for c, m in markers.items()]
    )

    def touches(linked: DataFrame, channels: list[str]) -> DataFrame:
        """The channels that touched each user in time."""

        def in_time(day: F.Column) -> F.Column:
            return F.datediff("activated_on", day).between(1, lookback_days)

        found = [F.when(F.exists(c, in_time), F.lit(c)) for c in channels]
        return linked.join(firsts, "user_id").select("user_id", F.explode(F.array_compact(F.array(*found))).alias("channel"))

    by_mail = touches(split_hot_join(contact_identity_map(contacts), mail_days, "contact_key", skew), ["email"])
    by_screen = touches(split_hot_join(device_owners(devices), viewed, "device_id", skew), list(markers))
    channels = by_mail.unionByName(by_screen).groupBy("user_id").agg(F.collect_set("channel").alias("channels"))
    credited = firsts.join(channels, "user_id", "left").select(
        month_start(F.col("activated_on")).alias("month"), F.coalesce("channels", F.array(F.lit("none"))).alias("channels")
    )
    # Twelfths are whole numbers for one to four channels, so the sums are exact.
    shares = credited.select("month", F.explode("channels").alias("channel"), (F.lit(12) / F.size("channels")).cast("bigint").alias("twelfths"))
    return shares.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("activations"), (F.sum("twelfths") / 12.0).alias("credit")
    )


def activation_survival(users: DataFrame, activity: DataFrame, until: dt.date) -> DataFrame:
    """Kaplan-Meier curve of each registration month: ``(month, day, at_risk, activated, inactive_share)``.

    Users are followed from their registration to their activation or, without
    one, to ``until``; those who registered lately count as long as they could
    be watched.  Who activated before registering is left out.  There is a row
    for day 0 and for every day on which someone activated.
    """
    registered = users.select("user_id", F.to_date("registered_at").alias("start")).where(F.col("start") <= F.lit(until))
    ends = first_activation(activity).withColumn("day", F.when(F.col("activated_on") <= F.lit(until), F.col("activated_on")))
    followed = (
        registered.join(ends, "user_id", "left")
        .where(F.col("day").isNull() | (F.col("day") >= F.col("start")))
        .select(
            month_start(F.col("start")).alias("month"),
            F.datediff(F.coalesce("day", F.lit(until)), F.col("start")).alias("day"),
            F.col("day").isNotNull().cast("bigint").alias("activated"),
        )
    )
    leaving = followed.groupBy("month", "day").agg(F.count(F.lit(1)).alias("leaving"), F.sum("activated").alias("activated"))
    start = leaving.select("month", F.lit(0).alias("day"), F.lit(0).cast("bigint").alias("leaving"), F.lit(0).cast("bigint").alias("activated"))
    days = leaving.unionByName(start.distinct()).groupBy("month", "day").agg(F.sum("leaving").alias("leaving"), F.sum("activated").alias("activated"))
    # One row per day of a month's users.
    later = Window.partitionBy("month").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = days.withColumn("at_risk", F.sum("leaving").over(later))
    staying = F.product(1 - F.col("activated") / F.col("at_risk")).over(earlier)
    curve = at_risk.select("month", "day", "at_risk", "activated", staying.alias("inactive_share"))
    return curve.where((F.col("activated") > 0) | (F.col("day") == 0))
