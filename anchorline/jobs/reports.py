"""Report, bridge, quality and monitoring jobs over the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.config import DEFAULT
from anchorline.operators import activation_analysis, buyer_value, demand, features, quality, reports
from anchorline.plans import features as plans
from anchorline.sources import Sources, read_table

VOCAB = DEFAULT.vocabulary


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def daily_business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily in-scope purchases, buyers and spend by category."""
    return reports.daily_business_summary(_t(spark, root, "tx_headers"), VOCAB)


def monthly_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Active, new and returning buyers per month."""
    return reports.monthly_active_buyers(_t(spark, root, "tx_headers"), VOCAB).select(
        "month", "active", "new", "returning"
    )


def activation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """App activation within 30 and 90 days per registration month."""
    return reports.activation_funnel(_t(spark, root, "users"), _t(spark, root, "app_activity"))


def activation_rate_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Activation rate of training users by preferred tender."""
    return reports.activation_rate_by(plans.training_set(Sources.load(spark, root)), "preferred_payment")


def activation_rate_by_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Activation rate of training users by content seen and cross-shopping."""
    return reports.activation_rate_by(
        plans.training_set(Sources.load(spark, root)), "saw_catalog", "saw_promo", "saw_coupons", "cross_sell"
    )


def top_sites_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Ten stations with the highest in-scope spend per month."""
    return reports.top_sites_by_month(_t(spark, root, "tx_headers"), VOCAB)


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of purchases per canonical tender."""
    return reports.payment_mix_by_month(_t(spark, root, "tx_headers"), VOCAB)


def email_job_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Sends, opens, recipients, openers and open rate per send job."""
    return reports.email_job_engagement(_t(spark, root, "email_sent"), _t(spark, root, "email_opens"), VOCAB)


def points_running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day points balance per user."""
    return reports.points_running_balance(_t(spark, root, "points_ledger"))


def event_gate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of app event names with gate and counter flags."""
    return reports.event_gate_counts(_t(spark, root, "app_events"), VOCAB)


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """In-scope purchase volume by ISO weekday and hour."""
    return reports.weekday_hour_profile(_t(spark, root, "tx_headers"), VOCAB)


def purchase_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of days between successive purchases of a key."""
    return reports.purchase_gap_histogram(_t(spark, root, "tx_headers"), VOCAB)


def lapsed_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers of the first half of 2025 with no purchase from July 2025 on."""
    return reports.lapsed_buyers(_t(spark, root, "tx_headers"), VOCAB, dt.date(2025, 1, 1), dt.date(2025, 6, 30))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores of the last twelve months."""
    return reports.rfm_segments(_t(spark, root, "tx_headers"), VOCAB, dt.date(2025, 10, 1))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving activity and purchase rows per load day."""
    return reports.late_arrival_report(_t(spark, root, "app_activity"), _t(spark, root, "tx_headers"))


def key_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent join keys of the large fact tables."""
    tables = {
        "tx_headers": (_t(spark, root, "tx_headers"), "user_key"),
        "app_activity": (_t(spark, root, "app_activity"), "user_key"),
        "points_ledger": (_t(spark, root, "points_ledger"), "user_key"),
        "app_events": (_t(spark, root, "app_events"), "device_id"),
    }
    return reports.key_skew_report(tables)


def registration_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyer share of each registration month over the next six months."""
    return reports.registration_retention(_t(spark, root, "users"), _t(spark, root, "tx_headers"), VOCAB)


def activation_before_registration(spark: SparkSession, root: str) -> DataFrame:
    """Users whose first app activity predates their registration."""
    return reports.activation_before_registration(_t(spark, root, "users"), _t(spark, root, "app_activity"))


def split_tender_report(spark: SparkSession, root: str) -> DataFrame:
    """Purchase ids spread over several distinct rows."""
    return reports.split_tender_report(_t(spark, root, "tx_headers"))


def dedup_tx_headers(spark: SparkSession, root: str) -> DataFrame:
    """Purchase headers with exact repeated rows removed."""
    return reports.dedup_rows(_t(spark, root, "tx_headers"))


def contact_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased subscriber key to user bridge."""
    return features.contact_identity_map(_t(spark, root, "contacts"))


def device_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Device to user bridge with the number of owners per device."""
    return reports.device_identity_map(_t(spark, root, "devices"), DEFAULT.skew)


def monthly_email_reach(spark: SparkSession, root: str) -> DataFrame:
    """Users reached and opening per month, through the contact bridge."""
    return reports.monthly_email_reach(
        _t(spark, root, "email_sent"), _t(spark, root, "email_opens"), _t(spark, root, "contacts"), VOCAB
    )


def points_movement_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Points issued, redeemed, expired and adjusted per month."""
    return reports.points_movement_monthly(_t(spark, root, "points_ledger"))


def approx_buyers_by_site_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per station and month."""
    return reports.approx_buyers_by_site_month(_t(spark, root, "tx_headers"), VOCAB)


def approx_ticket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ticket quantiles per category."""
    return reports.approx_ticket_quantiles(_t(spark, root, "tx_headers"), VOCAB)


def approx_daily_active_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active devices per day."""
    return reports.approx_daily_active_devices(_t(spark, root, "app_events"))


def normalized_user_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw user key with the user it names."""
    return quality.normalized_user_keys(
        [_t(spark, root, n) for n in ("app_activity", "tx_headers", "points_ledger")], _t(spark, root, "users")
    )


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeats, NULL first columns and bad keys per source table."""
    return quality.source_quality_report(Sources.load(spark, root))


def quarantine_bad_keys(spark: SparkSession, root: str) -> DataFrame:
    """User keys the feature jobs cannot resolve, per table."""
    return quality.quarantine_bad_keys(
        {n: _t(spark, root, n) for n in ("app_activity", "tx_headers", "points_ledger")}
    ).groupBy("table_name", "user_key", "reason").agg(F.count(F.lit(1)).alias("rows"))


def feature_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-feature distribution shift between training and scoring sets."""
    src = Sources.load(spark, root)
    return quality.feature_drift(plans.training_set(src), plans.scoring_set(src))


def activation_after_first_open(spark: SparkSession, root: str) -> DataFrame:
    """Activation within seven days of a user's first marketing e-mail open, per month."""
    return reports.activation_after_first_open(
        _t(spark, root, "email_sent"),
        _t(spark, root, "email_opens"),
        _t(spark, root, "contacts"),
        _t(spark, root, "app_activity"),
        VOCAB,
    )


def fuel_to_store_conversion(spark: SparkSession, root: str) -> DataFrame:
    """First store purchase within 90 days of the first fuel purchase, per month."""
    return reports.fuel_to_store_conversion(_t(spark, root, "tx_headers"), VOCAB)


def station_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Buyers per month and station, and how many come back to it within 30 days."""
    return reports.station_return_rate(_t(spark, root, "tx_headers"), VOCAB)


def activation_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Activation rate of registered users by the platforms of their devices."""
    return reports.activation_by_platform(
        _t(spark, root, "users"), _t(spark, root, "devices"), _t(spark, root, "app_activity")
    )


def points_liability_aging(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding points per accrual month, oldest accruals consumed first."""
    return reports.points_liability_aging(_t(spark, root, "points_ledger"))


def registration_cohort_spend(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative spend and buyers of each registration month by week since registration."""
    return reports.registration_cohort_spend(_t(spark, root, "users"), _t(spark, root, "tx_headers"), VOCAB)


def coupon_redemption_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Coupon screen viewers, coupon product users and their overlap per month."""
    return reports.coupon_redemption_funnel(
        _t(spark, root, "app_events"), _t(spark, root, "devices"), _t(spark, root, "app_activity"), VOCAB, DEFAULT.skew
    )


def site_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station's monthly purchases by canonical tender."""
    return reports.site_payment_mix(_t(spark, root, "tx_headers"), VOCAB)


def campaign_open_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Recipients and openers of each send job, those who buy within three days of an open, and their spend."""
    tables = [_t(spark, root, name) for name in ("email_sent", "email_opens", "contacts", "tx_headers")]
    return reports.campaign_open_to_purchase(*tables, VOCAB)


def activation_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Credit of e-mails and app screens for the activations of each month."""
    tables = [_t(spark, root, name) for name in ("app_activity", "contacts", "email_opens", "devices", "app_events")]
    return activation_analysis.activation_attribution(*tables, VOCAB, DEFAULT.skew)


def activation_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each registration month still without an activation, by days since registration."""
    until = DEFAULT.snapshot.as_of - dt.timedelta(days=1)
    return activation_analysis.activation_survival(_t(spark, root, "users"), _t(spark, root, "app_activity"), until)


def site_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual purchases of each station on the seven days after September 2025."""
    return demand.site_demand_forecast(_t(spark, root, "tx_headers"), VOCAB)


def buyer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected and actual spend of each active buyer in the three months after July 2025."""
    return buyer_value.buyer_value_forecast(_t(spark, root, "tx_headers"), VOCAB)
