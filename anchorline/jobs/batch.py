"""Backfills, audit, maintained snapshot, identity groups and the propensity model."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.config import DEFAULT
from anchorline.operators import identity, propensity
from anchorline.plans import activation_snapshot, audit, backfill, erasure, model_checks, refresh
from anchorline.plans import email_effect as mailing
from anchorline.plans import features as plans
from anchorline.session import scratch_path
from anchorline.sources import Sources, read_table


def training_set_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Training matrices of six monthly cutoffs, stacked."""
    return backfill.training_set_backfill(Sources.load(spark, root))


def scoring_set_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Scoring matrices of four month-end as-of dates, stacked."""
    return backfill.scoring_set_backfill(Sources.load(spark, root))


def point_in_time_audit(spark: SparkSession, root: str) -> DataFrame:
    """Feature mismatches when facts on or after t0 are removed (all must be 0)."""
    return audit.point_in_time_audit(Sources.load(spark, root))


def late_load_impact(spark: SparkSession, root: str) -> DataFrame:
    """Training rows whose label, anchor or features change when late-loaded rows are left out."""
    return audit.late_load_impact(Sources.load(spark, root))


def first_activation_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first activation, first product and latest load time."""
    return activation_snapshot.first_activation_snapshot(read_table(spark, root, "app_activity"))


def shared_device_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of users linked through shared devices."""
    return identity.connected_components(identity.device_links(read_table(spark, root, "devices")), DEFAULT.skew)


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of users linked through shared devices or contact ids."""
    links = identity.device_links(read_table(spark, root, "devices")).unionByName(
        identity.contact_links(read_table(spark, root, "contacts"))
    )
    return identity.connected_components(links, DEFAULT.skew)


def _holdout() -> F.Column:
    return (F.col("user_id") % 5) == 0


def activation_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Holdout quality of the propensity model fitted on the training set."""
    report, _ = propensity.holdout_report(plans.training_set(Sources.load(spark, root)), _holdout())
    return report


def _scores(src: Sources) -> DataFrame:
    model = propensity.fit(plans.training_set(src))
    return propensity.scores(model, plans.scoring_set(src))


def activation_scores(spark: SparkSession, root: str) -> DataFrame:
    """Propensity score and rank of every user of the scoring set."""
    return _scores(Sources.load(spark, root))


def propensity_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Scores checked against realized activations: counts, AUC, top-decile lift."""
    src = Sources.load(spark, root)
    labels = plans.realized_labels(src).select("user_id", F.col("label").alias("outcome"))
    scored = _scores(src)
    outcomes = scored.select("user_id").join(labels, "user_id", "left").select(
        "user_id", F.coalesce(F.col("outcome"), F.lit(0)).alias("outcome")
    )
    return propensity.evaluate(scored, outcomes)


def scoring_set_explanations(spark: SparkSession, root: str) -> DataFrame:
    """The three inputs that contribute most to each scored user's propensity score."""
    src = Sources.load(spark, root)
    model = propensity.fit(plans.training_set(src))
    return propensity.explanations(model, plans.scoring_set(src))


def model_store(spark: SparkSession, root: str, kind: str = "propensity_models") -> str:
    """Where the models fitted on the tables under ``root`` are kept: a folder of the warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{kind}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def target_scores(src: Sources, store: str) -> DataFrame:
    """Scores of all registered users to win for the app, by the newest model saved under ``store``.

    Only an empty store has a model fitted and saved first.  Users need the
    purchases that the scoring set asks for.
    """
    spark = src.users.sparkSession
    if propensity.load_latest(spark, store) is None:
        propensity.save_version(propensity.fit(plans.training_set(src)), spark, store)
    version, model = propensity.load_latest(spark, store)
    targets = plans.user_feature_snapshot(src).where((F.col("activated") == 0) & (F.col("tx") >= DEFAULT.scoring.min_tx))
    return model.score(targets).select("user_id", "score", F.lit(version).alias("model_version"))


def campaign_target_scores(spark: SparkSession, root: str) -> DataFrame:
    """Propensity scores of every registered user without an activation, by the saved model."""
    return target_scores(Sources.load(spark, root), model_store(spark, root))


INACTIVE_SINCE = dt.date(2024, 11, 1)


def inactive_user_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and erased per table when the data of inactive users is removed from copies of all tables."""
    folder = scratch_path(spark, f"erased-{uuid.uuid4().hex}")
    return erasure.erase_inactive_users(Sources.load(spark, root), INACTIVE_SINCE, folder)


def email_effect(spark: SparkSession, root: str) -> DataFrame:
    """Additional activations caused by marketing e-mails, at four month ends."""
    return mailing.effect(mailing.stratify(mailing.mailing_matrix(Sources.load(spark, root))))


def feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rows, changed and recomputed users of each weekly load applied to a new user feature snapshot."""
    return refresh.refresh(Sources.load(spark, root), scratch_path(spark, f"snapshot-{uuid.uuid4().hex}"))


def propensity_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the propensity model as it would have been fitted at four past month ends."""
    return model_checks.backtest(Sources.load(spark, root))


def propensity_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated quality of the candidate models; the best is fitted on all rows and saved."""
    matrix = plans.training_set(Sources.load(spark, root))
    return model_checks.select_model(matrix, model_store(spark, root, "selected_models"))
