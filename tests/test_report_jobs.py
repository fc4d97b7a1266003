"""Report and bridge jobs against their plain-SQL statements; sketches against exact counts."""

from __future__ import annotations

import statistics

import pytest

from anchorline.config import DEFAULT
from anchorline.jobs import reports as jobs
from anchorline.jobs import reports_sql as sql
from anchorline.operators import reports as operators
from tests.conftest import assert_same_records, assert_same_rows, data_dir, duck
from tests.user_features import Loyalty

CASES = {
    "daily_business_summary": sql.DAILY_BUSINESS_SUMMARY_SQL,
    "monthly_active_buyers": sql.MONTHLY_ACTIVE_BUYERS_SQL,
    "activation_funnel": sql.ACTIVATION_FUNNEL_SQL,
    "top_sites_by_month": sql.TOP_SITES_BY_MONTH_SQL,
    "payment_mix_by_month": sql.PAYMENT_MIX_BY_MONTH_SQL,
    "email_job_engagement": sql.EMAIL_JOB_ENGAGEMENT_SQL,
    "points_running_balance": sql.POINTS_RUNNING_BALANCE_SQL,
    "event_gate_counts": sql.EVENT_GATE_COUNTS_SQL,
    "weekday_hour_profile": sql.WEEKDAY_HOUR_PROFILE_SQL,
    "purchase_gap_histogram": sql.PURCHASE_GAP_HISTOGRAM_SQL,
    "lapsed_buyers": sql.LAPSED_BUYERS_SQL,
    "rfm_segments": sql.RFM_SEGMENTS_SQL,
    "late_arrival_report": sql.LATE_ARRIVAL_REPORT_SQL,
    "key_skew_report": sql.KEY_SKEW_REPORT_SQL,
    "registration_retention": sql.REGISTRATION_RETENTION_SQL,
    "activation_before_registration": sql.ACTIVATION_BEFORE_REGISTRATION_SQL,
    "split_tender_report": sql.SPLIT_TENDER_REPORT_SQL,
    "dedup_tx_headers": sql.DEDUP_TX_HEADERS_SQL,
    "contact_identity_map": sql.CONTACT_IDENTITY_MAP_SQL,
    "device_identity_map": sql.DEVICE_IDENTITY_MAP_SQL,
    "monthly_email_reach": sql.MONTHLY_EMAIL_REACH_SQL,
    "points_movement_monthly": sql.POINTS_MOVEMENT_MONTHLY_SQL,
    "normalized_user_keys": sql.NORMALIZED_USER_KEYS_SQL,
    "source_quality_report": sql.SOURCE_QUALITY_REPORT_SQL,
    "quarantine_bad_keys": sql.QUARANTINE_BAD_KEYS_SQL,
    "activation_after_first_open": sql.ACTIVATION_AFTER_FIRST_OPEN_SQL,
    "fuel_to_store_conversion": sql.FUEL_TO_STORE_CONVERSION_SQL,
    "station_return_rate": sql.STATION_RETURN_RATE_SQL,
    "activation_by_platform": sql.ACTIVATION_BY_PLATFORM_SQL,
    "points_liability_aging": sql.POINTS_LIABILITY_AGING_SQL,
    "registration_cohort_spend": sql.REGISTRATION_COHORT_SPEND_SQL,
    "coupon_redemption_funnel": sql.COUPON_REDEMPTION_FUNNEL_SQL,
    "site_payment_mix": sql.SITE_PAYMENT_MIX_SQL,
    "campaign_open_to_purchase": sql.CAMPAIGN_OPEN_TO_PURCHASE_SQL,
    "activation_attribution": sql.ACTIVATION_ATTRIBUTION_SQL,
    "activation_survival": sql.ACTIVATION_SURVIVAL_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, root), CASES[name], root)


EXACT_BUYERS = """SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, site, COUNT(*) AS rows,
  COUNT(DISTINCT TRY_CAST(trim(substr(user_key, 10)) AS BIGINT)) AS exact
FROM tx_headers
WHERE business IN ('FUEL','KIOSK','SHOP') AND channel IN ('CAJA','POSES','APPPERSONAS') AND authorizer = 'PERSONAS'
  AND site IS NOT NULL AND TRY_CAST(trim(substr(user_key, 10)) AS BIGINT) IS NOT NULL
GROUP BY 1, 2"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_buyers_within_five_percent(spark, scale):
    root = data_dir(scale)
    got = {(r.month, r.site): (r.rows, r.buyers_est) for r in jobs.approx_buyers_by_site_month(spark, root).collect()}
    want = duck(root).execute(EXACT_BUYERS).fetchall()
    assert len(got) == len(want)
    for month, site, rows, exact in want:
        g_rows, est = got[(month, site)]
        assert g_rows == rows
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_devices_within_two_percent(spark, scale):
    root = data_dir(scale)
    got = {r.event_date: (r.rows, r.devices_est) for r in jobs.approx_daily_active_devices(spark, root).collect()}
    want = duck(root).execute(
        "SELECT event_date, COUNT(*), COUNT(DISTINCT device_id) FROM app_events WHERE event_date IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(want)
    for day, rows, exact in want:
        assert got[day][0] == rows
        assert abs(got[day][1] - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    con.execute(
        """CREATE TEMP TABLE amounts AS SELECT CASE WHEN business = 'FUEL' THEN 'fuel' ELSE 'store' END AS category, amount
        FROM (SELECT DISTINCT * FROM tx_headers) t
        WHERE business IN ('FUEL','KIOSK','SHOP') AND channel IN ('CAJA','POSES','APPPERSONAS')
          AND authorizer = 'PERSONAS' AND amount IS NOT NULL"""
    )
    for r in jobs.approx_ticket_quantiles(spark, root).collect():
        n = con.execute("SELECT COUNT(*) FROM amounts WHERE category = ?", [r.category]).fetchone()[0]
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, at_or_below = con.execute(
                "SELECT COUNT(CASE WHEN amount < ? THEN 1 END), COUNT(CASE WHEN amount <= ? THEN 1 END) "
                "FROM amounts WHERE category = ?",
                [v, v, r.category],
            ).fetchone()
            assert below <= (q + 0.01) * n
            assert at_or_below >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_set_reports(spark, scale):
    """Activation rates and drift, from feature rows worked out user by user."""
    root = data_dir(scale)
    facts = Loyalty(root)
    train, score = facts.training_set(), facts.scoring_set()
    for job, keys in {
        jobs.activation_rate_by_payment: ["preferred_payment"],
        jobs.activation_rate_by_exposure: ["saw_catalog", "saw_promo", "saw_coupons", "cross_sell"],
    }.items():
        groups: dict = {}
        for r in train:
            groups.setdefault(tuple(r[k] for k in keys), []).append(r["label"])
        want = [{**dict(zip(keys, k)), "users": len(v), "activated": sum(v), "rate": sum(v) / len(v)} for k, v in groups.items()]
        assert_same_records(job(spark, root), want)
    drift = {r["column_name"]: r for r in jobs.feature_drift_summary(spark, root).collect()}
    assert set(drift) == set(train[0]) - {"user_id", "label", "t0", "preferred_payment"}
    for name, row in drift.items():
        sides = [[r[name] for r in side] for side in (train, score)]
        known = [[v for v in side if v is not None] for side in sides]
        means = [statistics.fmean(k) if k else None for k in known]
        for got, want in zip((row["train_mean"], row["score_mean"]), means):
            assert got == (want if want is None else pytest.approx(want, rel=1e-9)), name
        for got, side in zip((row["train_null_share"], row["score_null_share"]), sides):
            assert got == pytest.approx(side.count(None) / len(side)) if side else got is None, name
        spread = statistics.pstdev(known[0]) if known[0] else 0
        if spread and means[1] is not None:
            assert row["std_diff"] == pytest.approx((means[1] - means[0]) / spread, rel=1e-6, abs=1e-9), name


def test_feature_drift_columns(spark):
    out = jobs.feature_drift_summary(spark, data_dir("sf0.01")).collect()
    names = {r.column_name for r in out}
    assert "tx" in names and "preferred_payment" not in names and "t0" not in names
    for r in out:
        assert r.train_null_share is None or 0 <= r.train_null_share <= 1


def test_points_liability_consumes_oldest_accruals_first(spark):
    from pyspark.sql import functions as F

    from anchorline.operators import reports as ops

    # Made-up movements: 100 in January, 50 in March, 120 consumed in total.
    ledger = spark.createDataFrame(
        [
            ("PERSONAS_1", "2025-01-05", 100, "ACUMULACION"),
            ("PERSONAS_1", "2025-02-01", -70, "CANJE"),
            ("PERSONAS_1", "2025-03-10", 50, "ACUMULACION"),
            ("PERSONAS_1", "2025-04-01", -50, "VENCIMIENTO"),
            ("PERSONAS_2", "2025-03-01", 10, "ACUMULACION"),
        ],
        "user_key string, tx_date string, amount long, movement string",
    ).withColumn("tx_date", F.col("tx_date").cast("date"))
    got = {r.month.month: (r.accrued, r.outstanding, r.holders) for r in ops.points_liability_aging(ledger).collect()}
    assert got == {1: (100, 0, 0), 3: (60, 40, 2)}


def test_campaign_purchases_follow_the_open_by_up_to_72_hours(spark):
    """One user opens at noon; jobs without a resolved open keep their row."""
    at = "timestamp_ntz'2025-03-{} {}'".format
    sent = spark.sql(f"SELECT job_id, key AS subscriber_key, 'Sent' AS event_type, {at('01', '09:00')} AS ts "
                     "FROM VALUES (1L, 'A'), (1L, 'b'), (2L, 'a'), (3L, 'nobody') AS t(job_id, key)")
    opens = spark.sql(f"SELECT 1L AS job_id, 'a' AS subscriber_key, 'Open' AS event_type, {at('01', '12:00')} AS ts")
    contacts = spark.sql("SELECT * FROM VALUES ('a', '7'), ('B', '8') AS t(contact_id, user_id)")
    times = [at("01", "11:59"), at("01", "12:00"), at("04", "12:00"), at("04", "12:01"), "NULL"]
    rows = ", ".join(f"({n}L, {t}, {10 ** n}L)" for n, t in enumerate(times))
    tx = spark.sql(
        "SELECT tx_id, 'PERSONAS_7' AS user_key, 'SHOP' AS business, 'CAJA' AS channel, 'PERSONAS' AS authorizer, "
        f"coalesce(to_date(ts), date'2025-03-03') AS tx_date, ts, amount FROM VALUES {rows} AS t(tx_id, ts, amount)"
    )
    got = operators.campaign_open_to_purchase(sent, opens, contacts, tx, DEFAULT.vocabulary).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, 1, 10_110), (2, 1, 0, 0, 0), (3, 0, 0, 0, 0)]
