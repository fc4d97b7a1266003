"""Point-in-time feature matrices: training, scoring and snapshot sets.

Training and scoring share one feature builder and differ only in their
cohort and date bounds.  Each feature group is reduced to one row per user and
anchor before the groups are joined to the cohort, so those joins add no
fan-out.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, FeatureWindow, Settings, add_months
from anchorline.operators import activation, features, transactions
from anchorline.operators.skew import split_hot_join
from anchorline.session import stash
from anchorline.sources import Sources

FEATURE_COLUMNS = [
    "preferred_payment",
    "points",
    "tx",
    "tx_fuel",
    "tx_store",
    "tx_1m",
    "tx_3m",
    "tx_6m",
    "spend",
    "spend_fuel",
    "spend_store",
    "avg_ticket_fuel",
    "avg_ticket_store",
    "emails_sent",
    "emails_opened",
    "avg_gap_days",
    "weekend_share",
    "peak_share",
    "cross_sell",
    "saw_catalog",
    "saw_promo",
    "saw_coupons",
]

# Columns set to 0 when a user has no rows in their feature group; all other
# feature columns stay NULL.
ZERO_FILLED = [
    "points",
    "tx",
    "tx_fuel",
    "tx_store",
    "tx_1m",
    "tx_3m",
    "tx_6m",
    "spend",
    "emails_sent",
    "emails_opened",
    "cross_sell",
    "saw_catalog",
    "saw_promo",
    "saw_coupons",
]

TRAINING_COLUMNS = ["user_id", "label", "t0", *FEATURE_COLUMNS]
SCORING_COLUMNS = ["user_id", "label", *FEATURE_COLUMNS]
SNAPSHOT_COLUMNS = ["user_id", "activated", *FEATURE_COLUMNS]


def _min_date(*days: dt.date | None) -> dt.date | None:
    present = [d for d in days if d is not None]
    return min(present) if present else None


def materialize_cohort(cohort: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, int]:
    """Writes the cohort to the shared checkpoint folder and counts it.

    Every feature group reads the cohort, so it is computed once; the
    checkpoint also cuts its lineage, so a lost executor does not recompute
    the activation history.  The count is the proven size bound that decides
    whether the cohort may be broadcast.
    """
    stored = stash(cohort, "cohort")
    rows = stored.count()
    if rows <= settings.skew.broadcast_rows:
        stored = F.broadcast(stored)
    return stored, rows


class FeatureGroups:
    """The feature groups of a cohort, each with one row per ``user_id`` and ``t0``, built when first asked for.

    ``anchors`` holds ``user_id``, ``t0`` and ``since``, the first day of the
    purchase history that counts; ``rows`` is its counted size.
    """

    def __init__(self, src: Sources, anchors: DataFrame, rows: int, window: FeatureWindow, settings: Settings = DEFAULT):
        self.src, self.anchors, self.rows, self.window, self.settings = src, anchors, rows, window, settings
        self.vocab = settings.vocabulary

    @cached_property
    def purchases(self) -> DataFrame:
        """In-scope purchases of the cohort between ``since`` and ``t0``.

        Written once, so that the purchase history is scanned once for all
        groups built on it.
        """
        scoped = transactions.scope_transactions(
            self.src.tx_headers, self.vocab, self.window.tx_from, self.window.tx_until
        )
        found = transactions.tx_before_anchor(
            scoped, self.anchors, self.settings.skew, carry=("t0", "since"), cohort_rows=self.rows
        )
        return stash(found.where(F.col("tx_date") >= F.col("since")).drop("since"), "purchases")

    @cached_property
    def transactions(self) -> DataFrame:
        tx = features.transaction_features(self.purchases, self.vocab, self.window.trailing_months)
        return tx.join(features.purchase_cadence(self.purchases), features.KEYS, "left")

    @cached_property
    def payment(self) -> DataFrame:
        return features.preferred_payment(self.purchases, self.vocab)

    @cached_property
    def points(self) -> DataFrame:
        return features.points_balance(self.src.points_ledger, self.anchors, before=self.window.fact_before)

    @cached_property
    def email(self) -> DataFrame:
        before = _min_date(self.window.email_before, self.window.fact_before)
        log = features.email_event_log(self.src.email_sent, self.src.email_opens, self.vocab, before=before)
        return features.email_engagement(log, self.src.contacts, self.anchors)

    @cached_property
    def content(self) -> DataFrame:
        def devices_join(links: DataFrame, per_device: DataFrame, key: str) -> DataFrame:
            return split_hot_join(links, per_device, key, self.settings.skew)

        return features.content_exposure(
            self.src.app_events,
            self.src.devices,
            self.anchors,
            self.vocab,
            before=self.window.fact_before,
            split_join=devices_join,
        )


def feature_groups(src: Sources, cohort: DataFrame, window: FeatureWindow, settings: Settings = DEFAULT) -> FeatureGroups:
    """The feature groups of ``cohort`` within ``window``."""
    anchors, rows = materialize_cohort(cohort.withColumn("since", F.lit(window.tx_from)), settings)
    return FeatureGroups(src, anchors, rows, window, settings)


def assemble_features(cohort: DataFrame, groups: FeatureGroups, min_tx: int | None) -> DataFrame:
    """Joins the groups to the cohort and applies the per-column defaults.

    With ``min_tx`` only users with at least that many distinct purchases
    before ``t0`` are kept (an inner join on the filtered purchase group);
    without it every cohort user is kept.
    """
    tx = groups.transactions
    if min_tx is not None:
        out = cohort.join(tx.where(F.col("tx") >= min_tx), features.KEYS, "inner")
    else:
        out = cohort.join(tx, features.KEYS, "left")
    for group in (groups.payment, groups.points, groups.email, groups.content):
        out = out.join(group, features.KEYS, "left")
    cols = [F.coalesce(F.col(c), F.lit(0)).alias(c) if c in ZERO_FILLED else F.col(c) for c in FEATURE_COLUMNS]
    return out.select(*cohort.columns, *cols)


def feature_matrix(
    src: Sources,
    cohort: DataFrame,
    window: FeatureWindow,
    settings: Settings = DEFAULT,
    min_tx: int | None = 2,
) -> DataFrame:
    """Feature row per cohort user: the cohort's columns and the features."""
    groups = feature_groups(src, cohort, window, settings)
    return assemble_features(groups.anchors, groups, min_tx)


def stacked_matrix(
    src: Sources, cohort: DataFrame, window: FeatureWindow, settings: Settings = DEFAULT, min_tx: int | None = 2
) -> DataFrame:
    """``feature_matrix`` of several cohorts at once, told apart by a column of their own.

    Each row brings its own ``t0`` and ``since``; ``window`` spans them all.
    The facts are read once, however many cohorts there are, and rows that
    share user and anchor share their features.
    """
    cohort = stash(cohort, "cohorts")
    anchors, rows = materialize_cohort(cohort.select(*features.KEYS, "since").distinct(), settings)
    return assemble_features(cohort, FeatureGroups(src, anchors, rows, window, settings), min_tx)


# ---------------------------------------------------------------- cohorts


def training_cohort(src: Sources, settings: Settings = DEFAULT, cutoff: dt.date | None = None) -> DataFrame:
    p = settings.training
    cutoff = cutoff or p.cutoff
    reg_to = p.registered_to if cutoff == p.cutoff else add_months(cutoff, -3)
    return activation.training_cohort(src.users, src.app_activity, p.registered_from, reg_to, cutoff)


def scoring_cohort(src: Sources, settings: Settings = DEFAULT, as_of: dt.date | None = None) -> DataFrame:
    p = settings.scoring
    as_of = as_of or p.as_of
    return activation.scoring_cohort(src.users, src.app_activity, as_of, add_months(as_of, -p.lookback_months))


# ---------------------------------------------------------------- matrices


def training_set(src: Sources, settings: Settings = DEFAULT, cutoff: dt.date | None = None) -> DataFrame:
    """Labelled training matrix; ``cutoff`` replaces the configured cutoff.

    With another cutoff the registration window ends three calendar months
    before it, as in the stacked backfill.
    """
    p = settings.training
    cutoff = cutoff or p.cutoff
    window = FeatureWindow(
        tx_from=p.history_start,
        tx_until=cutoff - dt.timedelta(days=1),
        email_before=cutoff,
        fact_before=cutoff,
    )
    cohort = training_cohort(src, settings, cutoff)
    return feature_matrix(src, cohort, window, settings, p.min_tx).select(*TRAINING_COLUMNS)


def scoring_set(src: Sources, settings: Settings = DEFAULT, as_of: dt.date | None = None) -> DataFrame:
    """Scoring matrix at ``as_of`` (default: the configured as-of date)."""
    p = settings.scoring
    as_of = as_of or p.as_of
    window = FeatureWindow(
        tx_from=add_months(as_of, -p.lookback_months),
        tx_until=as_of,
        email_before=as_of + dt.timedelta(days=1),
        fact_before=as_of,
    )
    cohort = scoring_cohort(src, settings, as_of)
    return feature_matrix(src, cohort, window, settings, p.min_tx).select(*SCORING_COLUMNS)


def user_feature_snapshot(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    """Feature row of every registered user at the snapshot date, unfiltered."""
    p = settings.snapshot
    cohort = activation.snapshot_cohort(src.users, src.app_activity, p.as_of)
    out = feature_matrix(src, cohort, p.window(), settings, min_tx=None)
    return out.withColumnRenamed("label", "activated").select(*SNAPSHOT_COLUMNS)


def realized_labels(src: Sources, settings: Settings = DEFAULT) -> DataFrame:
    p = settings.labels
    return activation.realized_labels(src.app_activity, p.start, p.end)
