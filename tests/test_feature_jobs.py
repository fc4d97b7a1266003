"""Feature jobs against a computation that goes through the facts user by user."""

from __future__ import annotations

import functools

import pytest
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, Settings, SkewParams, add_months
from anchorline.jobs import features as jobs
from anchorline.jobs import features_sql as sql
from anchorline.plans import features as plans
from anchorline.sources import Sources
from tests.conftest import assert_same_records, assert_same_rows, data_dir
from tests.user_features import Loyalty

SCALES = ["sf0.01", "odd"]
GROUPS = {
    "preferred_payment": ["preferred_payment"],
    "points_balance": ["points"],
    "email_engagement": ["emails_sent", "emails_opened"],
    "transaction_counts": ["tx", "tx_fuel", "tx_store"],
    "trailing_counts": ["tx_1m", "tx_3m", "tx_6m"],
    "spend_profile": ["spend", "spend_fuel", "spend_store", "avg_ticket_fuel", "avg_ticket_store"],
    "time_shares": ["weekend_share", "peak_share"],
    "cross_sell": ["cross_sell"],
    "purchase_cadence": ["avg_gap_days"],
    "content_exposure": ["saw_catalog", "saw_promo", "saw_coupons"],
}


@functools.cache
def facts(scale: str) -> Loyalty:
    return Loyalty(data_dir(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_activation_jobs_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.first_activation(spark, root), sql.FIRST_ACTIVATION_SQL, root)
    assert_same_rows(jobs.realized_labels(spark, root), sql.REALIZED_LABELS_SQL, root)


@pytest.mark.parametrize("scale", SCALES)
def test_matrices_and_cohorts(spark, scale):
    root, known = data_dir(scale), facts(scale)
    assert_same_records(jobs.training_set(spark, root), known.training_set())
    assert_same_records(jobs.scoring_set(spark, root), known.scoring_set())
    assert_same_records(jobs.training_cohort(spark, root).select("user_id", "label", "t0"), known.training_cohort())
    assert_same_records(jobs.scoring_cohort(spark, root).select("user_id", "label"), known.scoring_cohort())


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_of_every_user(spark, scale):
    known, as_of = facts(scale), DEFAULT.snapshot.as_of
    since = add_months(as_of, -DEFAULT.snapshot.history_months)
    want = [
        {"user_id": u, "activated": int(any(d < as_of for d in known.active[u])), **known.features(u, as_of, since)}
        for u, day in known.registered.items()
        if day is None or day < as_of
    ]
    assert_same_records(jobs.user_feature_snapshot(spark, data_dir(scale)), want)


@pytest.mark.parametrize("name", sorted(GROUPS))
def test_single_feature_jobs(spark, name):
    """Users with facts of the group have its features; the others are absent."""
    known, columns = facts("odd"), GROUPS[name]
    since = DEFAULT.training.history_start
    want = {c["user_id"]: known.features(c["user_id"], c["t0"], since) for c in known.training_cohort()}
    got = {r["user_id"]: r for r in jobs.__dict__[name](spark, data_dir("odd")).collect()}
    assert got and set(got) <= set(want)
    for user, features in want.items():
        if user in got:
            assert [got[user][c] for c in columns] == [features[c] for c in columns], user
        else:
            assert not any(features[c] for c in columns), user


@pytest.mark.parametrize("scale", SCALES)
def test_purchases_before_the_anchor(spark, scale):
    root, known = data_dir(scale), facts(scale)
    since, cutoff = DEFAULT.training.history_start, DEFAULT.training.cutoff
    scoped = jobs.scoped_transactions(spark, root)
    assert scoped.count() == sum(since <= p[2] < cutoff for rows in known.purchases.values() for p in rows)
    got = jobs.tx_before_anchor(spark, root).groupBy("user_id").agg(F.count("*"), F.sum("amount"), F.sum(F.greatest("gap_days", F.lit(0))))
    want = {}
    for c in known.training_cohort():
        rows = [p for p in known.purchases[c["user_id"]] if since <= p[2] < c["t0"]]
        if rows:
            spans = [[p[2] for p in rows if p[0] == key] for key in {p[0] for p in rows}]
            amounts = [p[6] for p in rows if p[6] is not None]
            # The gaps of a key add up to the time between its first and last purchase.
            want[c["user_id"]] = (len(rows), sum(amounts) if amounts else None, sum((max(d) - min(d)).days for d in spans))
    assert {r[0]: (r[1], r[2], r[3] or 0) for r in got.collect()} == want


def test_matrices_without_broadcast_use_the_hot_key_split(spark):
    """Beyond the broadcast bound the cohort is shuffle-joined with hot users split off."""
    tight = Settings(skew=SkewParams(min_rows=50, broadcast_rows=0))
    src = Sources.load(spark, data_dir("sf0.01"))
    assert_same_records(plans.training_set(src, tight), facts("sf0.01").training_set())
    assert_same_records(plans.scoring_set(src, tight), facts("sf0.01").scoring_set())
