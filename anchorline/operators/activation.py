"""First app activation per user and the cohorts anchored on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.functions import user_id_from_key


def activity_days(activity: DataFrame) -> DataFrame:
    """``(user_id, day)`` of every activity row with a resolvable user and time."""
    return (
        activity.select(user_id_from_key(F.col("user_key")).alias("user_id"), F.to_date("ts").alias("day"))
        .where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    )


def first_activation(
    activity: DataFrame,
    until: dt.date | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Earliest activity date per user: ``(user_id, activated_on)``.

    Only days before ``until`` count (on or before it when ``inclusive``);
    with no bound the whole history counts.  Repeated rows change nothing.
    The bound is applied before the minimum: applying it after would turn
    users active earlier into first-time users.
    """
    days = activity_days(activity)
    if until is not None:
        bound = F.lit(until)
        days = days.where(F.col("day") <= bound if inclusive else F.col("day") < bound)
    return days.groupBy("user_id").agg(F.min("day").alias("activated_on"))


def realized_labels(activity: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Users whose first-ever activation lies in ``[start, end]``, label 1."""
    first = first_activation(activity)
    return first.where(F.col("activated_on").between(F.lit(start), F.lit(end))).select(
        "user_id", F.lit(1).alias("label")
    )


def registered_between(users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Users whose registration date lies in ``[start, end]``."""
    return users.select("user_id", F.to_date("registered_at").alias("registered_on")).where(
        F.col("registered_on").between(F.lit(start), F.lit(end))
    )


def training_cohort(
    users: DataFrame,
    activity: DataFrame,
    registered_from: dt.date,
    registered_to: dt.date,
    cutoff: dt.date,
) -> DataFrame:
    """Training users with their anchor ``t0`` and label.

    ``t0`` is the first activation before ``cutoff``, else ``cutoff``; label 1
    when the user activated.  ``days_to_anchor`` may be negative because
    activation can precede registration.
    """
    activations = first_activation(activity, until=cutoff)
    return (
        registered_between(users, registered_from, registered_to)
        .join(activations, "user_id", "left")
        .select(
            "user_id",
            F.col("activated_on").isNotNull().cast("int").alias("label"),
            F.coalesce(F.col("activated_on"), F.lit(cutoff)).alias("t0"),
            "registered_on",
        )
        .withColumn("days_to_anchor", F.datediff("t0", "registered_on"))
    )


def scoring_cohort(
    users: DataFrame,
    activity: DataFrame,
    as_of: dt.date,
    registered_from: dt.date,
) -> DataFrame:
    """Users registered in ``[registered_from, as_of]`` with no activity up to ``as_of``.

    An activation on ``as_of`` itself removes the user.  ``t0`` is ``as_of``
    and the label is 0 for everyone.
    """
    active = first_activation(activity, until=as_of, inclusive=True).select("user_id")
    return (
        registered_between(users, registered_from, as_of)
        .join(active, "user_id", "left_anti")
        .select("user_id", F.lit(0).alias("label"), F.lit(as_of).alias("t0"), "registered_on")
    )


def snapshot_cohort(users: DataFrame, activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Every user registered before ``as_of`` (or with no registration time).

    ``label`` says whether the user has activity dated before ``as_of``.
    """
    active = first_activation(activity, until=as_of)
    return (
        users.select("user_id", F.to_date("registered_at").alias("registered_on"))
        .where(F.col("registered_on").isNull() | (F.col("registered_on") < F.lit(as_of)))
        .join(active, "user_id", "left")
        .select(
            "user_id",
            F.col("activated_on").isNotNull().cast("int").alias("label"),
            F.lit(as_of).alias("t0"),
            "registered_on",
        )
    )
