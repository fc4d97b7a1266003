"""What marketing e-mails add to app activations.

Mailed users are no random choice, so their activation rate cannot simply be
compared with that of the others.  A model estimates from a user's features how
likely they were to be mailed; users of about the same likelihood are alike in
what decided it, and mailed and unmailed ones are compared within such strata.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, FeatureWindow, Settings, add_months
from anchorline.operators import activation, features, propensity
from anchorline.plans import features as plans
from anchorline.plans.backfill import SCORING_AS_OF
from anchorline.session import stash
from anchorline.sources import Sources

SENDING_DAYS = 29
OUTCOME_DAYS = 7


def mailing_matrix(src: Sources, dates=SCORING_AS_OF, settings: Settings = DEFAULT) -> DataFrame:
    """``as_of, user_id, mailed, outcome`` and the features before the mailing period, for each date.

    Users registered before that period who have not activated by ``as_of``.
    ``mailed``: a marketing e-mail was sent to them in the period; ``outcome``:
    they activate within a week after it.
    """
    months = settings.snapshot.history_months
    firsts = stash(activation.first_activation(src.app_activity), "activations")
    registered = src.users.select("user_id", F.to_date("registered_at").alias("registered_on"))
    cohorts = []
    for day in dates:
        t0 = day - dt.timedelta(days=SENDING_DAYS)
        users = registered.where(F.col("registered_on") < F.lit(t0)).join(firsts, "user_id", "left")
        cohorts.append(
            users.where(F.col("activated_on").isNull() | (F.col("activated_on") > F.lit(day))).select(
                F.lit(day).alias("as_of"),
                "user_id",
                F.lit(t0).alias("t0"),
                F.lit(add_months(t0, -months)).alias("since"),
                F.coalesce(F.datediff("activated_on", F.lit(day)) <= OUTCOME_DAYS, F.lit(False)).cast("int").alias("outcome"),
            )
        )
    last = max(dates) - dt.timedelta(days=SENDING_DAYS)
    first = add_months(min(dates) - dt.timedelta(days=SENDING_DAYS), -months)
    window = FeatureWindow(first, last - dt.timedelta(days=1), email_before=None, fact_before=last)
    matrix = plans.stacked_matrix(src, reduce(DataFrame.unionByName, cohorts), window, settings, min_tx=None)
    log = features.email_event_log(src.email_sent, src.email_opens.limit(0), settings.vocabulary)
    sent = features.user_email_days(log, src.contacts).where("sent > 0").select("user_id", "event_day")
    inside = {d: F.col("event_day").between(F.lit(d - dt.timedelta(days=SENDING_DAYS)), F.lit(d)) for d in dates}
    periods = F.array_compact(F.array(*[F.when(hit, F.lit(d)) for d, hit in inside.items()]))
    mailed = sent.select("user_id", F.explode(periods).alias("as_of")).distinct().withColumn("mailed", F.lit(1))
    return matrix.join(mailed, ["as_of", "user_id"], "left").select(
        "as_of", "user_id", F.coalesce("mailed", F.lit(0)).alias("mailed"), "outcome", *plans.FEATURE_COLUMNS
    )


def stratify(matrix: DataFrame, strata: int = 20) -> DataFrame:
    """Adds ``stratum``: users of one date with about the same likelihood of being mailed."""
    matrix = stash(matrix, "mailing")
    parts = []
    for day in sorted(r[0] for r in matrix.select("as_of").distinct().collect()):
        rows = matrix.where(F.col("as_of") == F.lit(day))
        inputs = rows.select("user_id", F.col("mailed").alias("label"), *plans.FEATURE_COLUMNS)
        chance = propensity.fit(inputs).score(inputs).select("user_id", F.round("score", 9).alias("chance"))
        parts.append(rows.join(chance, "user_id"))
    if not parts:
        return matrix.withColumn("stratum", F.lit(0))
    scored = stash(reduce(DataFrame.unionByName, parts), "mailing-chances")
    steps = [i / strata for i in range(1, strata)]
    # One row of bounds for each date.
    bounds = scored.where("mailed = 1").groupBy("as_of").agg(F.percentile_approx("chance", steps, 10_000).alias("bounds"))
    placed = scored.join(F.broadcast(bounds), "as_of", "left")
    stratum = F.coalesce(F.size(F.filter("bounds", lambda b: b < F.col("chance"))), F.lit(0))
    return placed.withColumn("stratum", stratum).drop("bounds", "chance")


def effect(stratified: DataFrame) -> DataFrame:
    """Rates of both groups and the mean effect on comparable mailed users, with its 95% confidence interval.

    Strata without unmailed users say nothing and are left out of ``compared``.
    """
    is_mailed = F.col("mailed") == 1
    groups = stratified.groupBy("as_of", "stratum").agg(
        F.count_if(is_mailed).alias("m"),
        F.count_if(~is_mailed).alias("u"),
        F.coalesce(F.sum(F.when(is_mailed, F.col("outcome"))), F.lit(0)).alias("m_active"),
        F.coalesce(F.sum(F.when(~is_mailed, F.col("outcome"))), F.lit(0)).alias("u_active"),
    )
    both = (F.col("m") > 0) & (F.col("u") > 0)
    change = F.col("m_active") / F.col("m") - F.when(F.col("u") > 0, F.col("u_active") / F.col("u"))
    sums = groups.groupBy("as_of").agg(
        F.sum("m").alias("mailed"),
        F.sum("u").alias("unmailed"),
        F.try_divide(F.sum("m_active"), F.sum("m")).alias("mailed_rate"),
        F.try_divide(F.sum("u_active"), F.sum("u")).alias("unmailed_rate"),
        F.coalesce(F.sum(F.when(both, F.col("m"))), F.lit(0)).alias("compared"),
        F.sum(F.when(both, F.col("m") * change)).alias("total"),
        # Squared weights over group sizes, for the variance of the weighted mean.
        F.sum(F.when(both, F.col("m"))).alias("m_spread"),
        F.sum(F.when(both, F.col("m") * F.col("m") / F.col("u"))).alias("u_spread"),
        F.sum(F.when(both, F.col("m_active"))).alias("m_found"),
        F.sum(F.when(both, F.col("m") * F.col("u_active") / F.col("u"))).alias("u_found"),
    )
    n = F.when(F.col("compared") > 0, F.col("compared"))

    def variance(found: str, spread: str) -> F.Column:
        # One more activation and one more user without, so that no group seems certain.
        rate = (F.col(found) + 1) / (n + 2)
        return rate * (1 - rate) * F.col(spread) / (n * n)

    margin = 1.959964 * F.sqrt(variance("m_found", "m_spread") + variance("u_found", "u_spread"))
    mean = F.col("total") / n
    return sums.select(
        "as_of", "mailed", "unmailed", "mailed_rate", "unmailed_rate", "compared",
        mean.alias("effect"), (mean - margin).alias("low"), (mean + margin).alias("high"),
    )


def balance(stratified: DataFrame) -> DataFrame:
    """``(as_of, feature, mailed_mean, compared_mean)``: whether the compared groups are alike.

    Unmailed users weigh as much as the mailed ones of their stratum.
    """
    sizes = stratified.groupBy("as_of", "stratum").agg(F.sum("mailed").alias("m"), F.sum(1 - F.col("mailed")).alias("u")).where("m > 0 and u > 0")
    weight = F.when(F.col("mailed") == 1, 1.0).otherwise(F.col("m") / F.col("u"))
    names = [c for c in plans.FEATURE_COLUMNS if c != propensity.CATEGORICAL]
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in names])
    rows = stratified.join(sizes, ["as_of", "stratum"]).select("as_of", "mailed", weight.alias("w"), F.inline(values)).where("v is not null")

    def mean(group: int) -> F.Column:
        mine = F.col("mailed") == group
        return F.try_divide(F.sum(F.when(mine, F.col("w") * F.col("v"))), F.sum(F.when(mine, F.col("w"))))

    return rows.groupBy("as_of", "feature").agg(mean(1).alias("mailed_mean"), mean(0).alias("compared_mean"))
