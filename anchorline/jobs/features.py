"""Feature jobs: cohorts, feature groups and the training and scoring matrices.

Each function reads the source tables under ``root`` and returns the job's
result.  Jobs with features store their cohort first, which runs Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.config import DEFAULT
from anchorline.operators import activation, features, transactions
from anchorline.operators.skew import hot_keys
from anchorline.plans import features as plans
from anchorline.sources import Sources, read_table

TRAINING = DEFAULT.training
SCORING = DEFAULT.scoring
VOCAB = DEFAULT.vocabulary


def _sources(spark: SparkSession, root: str, *names: str) -> Sources:
    return Sources.load(spark, root, *names)


def _training_window():
    return TRAINING.window()


def _training_groups(spark: SparkSession, root: str) -> plans.FeatureGroups:
    src = _sources(spark, root)
    return plans.feature_groups(src, plans.training_cohort(src), _training_window())


def first_activation(spark: SparkSession, root: str) -> DataFrame:
    """First activation day per user before the training cutoff."""
    return activation.first_activation(read_table(spark, root, "app_activity"), until=TRAINING.cutoff)


def realized_labels(spark: SparkSession, root: str) -> DataFrame:
    """Users whose first-ever activation falls in the outcome window."""
    return plans.realized_labels(_sources(spark, root, "app_activity"))


def training_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Training users with anchor, label and days from registration to anchor."""
    return plans.training_cohort(_sources(spark, root, "users", "app_activity")).select(
        "user_id", "label", "t0", "registered_on", "days_to_anchor"
    )


def scoring_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Recent users without activation up to the as-of date."""
    return plans.scoring_cohort(_sources(spark, root, "users", "app_activity")).select("user_id", "label", "t0")


def scoped_transactions(spark: SparkSession, root: str) -> DataFrame:
    """In-scope purchase rows of the training history with purchase gaps."""
    tx = read_table(spark, root, "tx_headers")
    w = _training_window()
    return transactions.with_row_gaps(transactions.scope_transactions(tx, VOCAB, w.tx_from, w.tx_until))


def tx_before_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time join of in-scope purchases to the training cohort."""
    src = _sources(spark, root)
    w = _training_window()
    scoped = transactions.scope_transactions(src.tx_headers, VOCAB, w.tx_from, w.tx_until)
    hot = hot_keys(scoped, "user_id", DEFAULT.skew)
    gaps = transactions.with_row_gaps(scoped)
    out = transactions.tx_before_anchor(gaps, plans.training_cohort(src), DEFAULT.skew, hot=hot)
    return out.select(
        "user_id", "t0", "label", "user_key", "tx_id", "tx_date", "ts", "category", "payment", "amount", "gap_days"
    )


def preferred_payment(spark: SparkSession, root: str) -> DataFrame:
    """Most used raw tender before t0 per training user, folded."""
    return _training_groups(spark, root).payment.drop("t0")


def points_balance(spark: SparkSession, root: str) -> DataFrame:
    """Points balance of each training user before t0."""
    return _training_groups(spark, root).points.drop("t0")


def email_event_log(spark: SparkSession, root: str) -> DataFrame:
    """Stacked sends and opens before the training cutoff."""
    return features.email_event_log(
        read_table(spark, root, "email_sent"), read_table(spark, root, "email_opens"), VOCAB, before=TRAINING.cutoff
    )


def email_engagement(spark: SparkSession, root: str) -> DataFrame:
    """E-mails sent and opened per training user before t0."""
    return _training_groups(spark, root).email.drop("t0")


def _tx_group(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return _training_groups(spark, root).transactions.select("user_id", *cols)


def transaction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchases before t0: total, fuel and store."""
    return _tx_group(spark, root, "tx", "tx_fuel", "tx_store")


def trailing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct purchases in the last 1, 3 and 6 months before t0."""
    return _tx_group(spark, root, "tx_1m", "tx_3m", "tx_6m")


def spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Spend and average ticket by category before t0."""
    return _tx_group(spark, root, "spend", "spend_fuel", "spend_store", "avg_ticket_fuel", "avg_ticket_store")


def time_shares(spark: SparkSession, root: str) -> DataFrame:
    """Weekend and peak-hour shares of purchases before t0."""
    return _tx_group(spark, root, "weekend_share", "peak_share")


def cross_sell(spark: SparkSession, root: str) -> DataFrame:
    """Users buying both fuel and store items before t0."""
    return _tx_group(spark, root, "cross_sell")


def purchase_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Mean days between purchase days before t0."""
    return _tx_group(spark, root, "avg_gap_days")


def content_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Catalog, promo and coupon views before t0 through the user's devices."""
    return _training_groups(spark, root).content.drop("t0")


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled activation-propensity training matrix."""
    return plans.training_set(_sources(spark, root))


def scoring_set(spark: SparkSession, root: str) -> DataFrame:
    """Feature matrix of the users to score at the as-of date."""
    return plans.scoring_set(_sources(spark, root))


def user_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current feature row of every registered user."""
    return plans.user_feature_snapshot(_sources(spark, root))


def scoring_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Observed 0/1 outcome of every scored user."""
    src = _sources(spark, root)
    labels = plans.realized_labels(src).select("user_id", F.col("label").alias("outcome"))
    scored = plans.scoring_set(src).select("user_id")
    return scored.join(labels, "user_id", "left").select(
        "user_id", F.coalesce(F.col("outcome"), F.lit(0)).alias("outcome")
    )
