"""Command-line runner: ``python -m anchorline <job> --input DIR --output DIR``.

Runs one named job over the source tables in ``--input`` and stores its
result under ``--output``, with the job's bookkeeping: tables replace the
previous run, backfills refresh one partition at a time and resume, the
feature sets record their parameters and row counts, rows with unreadable
user keys are set aside, the audit fails on a leak, and the model is saved
with its feature list and metrics.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.config import DEFAULT
from anchorline.jobs import batch, features, reports
from anchorline.operators import propensity, quality
from anchorline.plans import activation_snapshot, audit, backfill, email_effect, erasure, model_checks, refresh
from anchorline.plans import features as plans
from anchorline.plans.tables import record_run, write_table
from anchorline.session import build_session
from anchorline.sources import KEYED_TABLES, Sources, read_table
from anchorline.streaming import jobs as streams

TABLE_JOBS = {
    **{
        name: getattr(features, name)
        for name in (
            "first_activation",
            "realized_labels",
            "training_cohort",
            "scoring_cohort",
            "scoped_transactions",
            "tx_before_anchor",
            "preferred_payment",
            "points_balance",
            "email_event_log",
            "email_engagement",
            "transaction_counts",
            "trailing_counts",
            "spend_profile",
            "time_shares",
            "cross_sell",
            "purchase_cadence",
            "content_exposure",
            "user_feature_snapshot",
            "scoring_outcomes",
        )
    },
    **{
        name: getattr(reports, name)
        for name in (
            "daily_business_summary",
            "monthly_active_buyers",
            "activation_funnel",
            "activation_rate_by_payment",
            "activation_rate_by_exposure",
            "top_sites_by_month",
            "payment_mix_by_month",
            "email_job_engagement",
            "points_running_balance",
            "event_gate_counts",
            "weekday_hour_profile",
            "purchase_gap_histogram",
            "lapsed_buyers",
            "rfm_segments",
            "late_arrival_report",
            "key_skew_report",
            "registration_retention",
            "activation_before_registration",
            "split_tender_report",
            "contact_identity_map",
            "device_identity_map",
            "monthly_email_reach",
            "points_movement_monthly",
            "approx_buyers_by_site_month",
            "approx_ticket_quantiles",
            "approx_daily_active_devices",
            "normalized_user_keys",
            "source_quality_report",
            "feature_drift_summary",
            "activation_after_first_open",
            "fuel_to_store_conversion",
            "station_return_rate",
            "activation_by_platform",
            "points_liability_aging",
            "registration_cohort_spend",
            "coupon_redemption_funnel",
            "site_payment_mix",
            "campaign_open_to_purchase",
            "activation_attribution",
            "activation_survival",
            "site_demand_forecast",
            "buyer_value_forecast",
        )
    },
    "shared_device_components": batch.shared_device_components,
    "identity_components": batch.identity_components,
    "late_load_impact": batch.late_load_impact,
    "propensity_evaluation": batch.propensity_evaluation,
    "scoring_set_explanations": batch.scoring_set_explanations,
    "propensity_backtest": batch.propensity_backtest,
}


def set_aside_bad_keys(src: Sources, folder: str) -> dict[str, int]:
    """Writes rows whose user key does not resolve and returns their counts per table."""
    rows = quality.quarantine_bad_keys({n: getattr(src, n) for n in KEYED_TABLES})
    write_table(rows, folder, ["table_name"])
    stored = rows.sparkSession.read.parquet(folder)
    return {r.table_name: r["count"] for r in stored.groupBy("table_name").count().collect()}


def run_training_set(spark: SparkSession, root: str, out: str) -> None:
    src = Sources.load(spark, root)
    bad = set_aside_bad_keys(src, os.path.join(out, "bad_keys"))
    result = plans.training_set(src)
    write_table(result, os.path.join(out, "table"))
    stored = spark.read.parquet(os.path.join(out, "table"))
    t = DEFAULT.training
    record_run(
        spark,
        os.path.join(out, "run"),
        job="training_set",
        cutoff=t.cutoff,
        history_start=t.history_start,
        registered=[t.registered_from, t.registered_to],
        trailing_months=list(t.window().trailing_months),
        rows=stored.count(),
        positives=stored.where(F.col("label") == 1).count(),
        bad_key_rows=bad,
    )


def run_scoring_set(spark: SparkSession, root: str, out: str) -> None:
    src = Sources.load(spark, root)
    bad = set_aside_bad_keys(src, os.path.join(out, "bad_keys"))
    write_table(plans.scoring_set(src), os.path.join(out, "table"))
    s = DEFAULT.scoring
    rows = spark.read.parquet(os.path.join(out, "table")).count()
    record_run(spark, os.path.join(out, "run"), job="scoring_set", as_of=s.as_of, lookback_months=s.lookback_months, rows=rows, bad_key_rows=bad)


def run_backfill(kind: str, spark: SparkSession, root: str, out: str, dates: list[dt.date] | None, redo: bool) -> None:
    src = Sources.load(spark, root)
    if kind == "training_set_backfill":
        column, default, build = "cutoff", backfill.TRAINING_CUTOFFS, backfill.training_set_backfill
    else:
        column, default, build = "as_of", backfill.SCORING_AS_OF, backfill.scoring_set_backfill
    written = backfill.refresh(src, out, column, dates or default, build, only_missing=not redo)
    print(f"{kind}: wrote {', '.join(d.isoformat() for d in written) or 'nothing (all stored)'}")


def run_audit(spark: SparkSession, root: str, out: str) -> None:
    result = audit.point_in_time_audit(Sources.load(spark, root))
    write_table(result, out)
    audit.assert_no_leak(spark.read.parquet(out))


def run_dedup(spark: SparkSession, root: str, out: str) -> None:
    rows = reports.dedup_tx_headers(spark, root).withColumn("tx_month", F.trunc("tx_date", "month"))
    write_table(rows, out, ["tx_month"])


def run_quarantine(spark: SparkSession, root: str, out: str) -> None:
    tables = {n: read_table(spark, root, n) for n in KEYED_TABLES}
    rows = quality.quarantine_bad_keys(tables)
    write_table(rows, os.path.join(out, "rows"), ["table_name"])
    stored = spark.read.parquet(os.path.join(out, "rows"))
    counts = stored.groupBy("table_name", "user_key", "reason").agg(F.count(F.lit(1)).alias("rows"))
    write_table(counts, os.path.join(out, "counts"))


def run_model(spark: SparkSession, root: str, out: str) -> None:
    matrix = plans.training_set(Sources.load(spark, root))
    report, model = propensity.holdout_report(matrix, (F.col("user_id") % 5) == 0)
    model.save(os.path.join(out, "model"))
    spark.createDataFrame([(c,) for c in model.feature_list], "feature string").coalesce(1).write.mode(
        "overwrite"
    ).json(os.path.join(out, "features"))
    write_table(report.coalesce(1), os.path.join(out, "metrics"))


def run_scores(spark: SparkSession, root: str, out: str) -> None:
    src = Sources.load(spark, root)
    model = propensity.fit(plans.training_set(src))
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    model.save(os.path.join(out, "models", version))
    scored = propensity.scores(model, plans.scoring_set(src)).withColumn("model_version", F.lit(version))
    write_table(scored, os.path.join(out, "scores"))


def run_target_scores(spark: SparkSession, root: str, out: str) -> None:
    """Scores with the newest model in ``out/models``; the first run fits and saves it."""
    scored = batch.target_scores(Sources.load(spark, root), os.path.join(out, "models"))
    write_table(scored, os.path.join(out, "scores"))


def run_erasure(spark: SparkSession, root: str, out: str) -> None:
    report = erasure.erase_inactive_users(Sources.load(spark, root), batch.INACTIVE_SINCE, os.path.join(out, "tables"))
    write_table(report, os.path.join(out, "report"))


def run_email_effect(spark: SparkSession, root: str, out: str) -> None:
    strata = email_effect.stratify(email_effect.mailing_matrix(Sources.load(spark, root)))
    write_table(email_effect.effect(strata), os.path.join(out, "effect"))
    write_table(email_effect.balance(strata), os.path.join(out, "balance"))


def run_refresh(spark: SparkSession, root: str, out: str) -> None:
    """Applies the loads that ``out/loads`` does not hold yet; the snapshot and the report replace those of the last run."""
    loads = os.path.join(out, "loads")
    report = refresh.refresh(Sources.load(spark, root), loads)
    write_table(refresh.current_snapshot(spark, loads), os.path.join(out, "snapshot"))
    write_table(report, os.path.join(out, "report"))


def run_selection(spark: SparkSession, root: str, out: str) -> None:
    """Saves the best model in ``out/models``, where ``campaign_target_scores`` with the same output finds it."""
    report = model_checks.select_model(plans.training_set(Sources.load(spark, root)), os.path.join(out, "models"))
    write_table(report, os.path.join(out, "candidates"))


def run_snapshot(spark: SparkSession, root: str, out: str, loads_per_version: int = 1) -> None:
    activation_snapshot.maintain(read_table(spark, root, "app_activity"), out, loads_per_version=loads_per_version)


STREAMS = {
    "stream_first_activation": (("app_activity",), streams.stream_first_activation),
    "stream_tx_dedup": (("tx_headers",), streams.stream_tx_dedup),
    "stream_daily_site_spend": (("tx_headers",), streams.stream_daily_site_spend),
    "stream_email_job_counts": (("email_sent", "email_opens"), streams.stream_email_job_counts),
    "stream_points_balance": (("points_ledger",), streams.stream_points_balance),
    "stream_activity_sessions": (("app_activity",), streams.stream_activity_sessions),
    "stream_gated_event_counts": (("app_events",), streams.stream_gated_event_counts),
}


def run_stream(name: str, spark: SparkSession, landing: str, out: str, checkpoint: str, compact: bool = False) -> None:
    """Drains the feeds under ``landing/<table>/`` into the job's table; resumable."""
    tables, job = STREAMS[name]
    feeds = [streams.read_feed(spark, os.path.join(landing, t), t) for t in tables]
    job(*feeds, out, checkpoint)
    if compact:
        before, after = streams.compact(spark, name, out)
        print(f"{name}: {before} data files compacted to {after}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="anchorline", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("--input", required=True, help="folder with <table>.parquet (or landing feeds for streams)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", help="stream checkpoint folder (streams only)")
    parser.add_argument("--compact", action="store_true", help="streams: fold the stored batches into few files afterwards")
    parser.add_argument("--master")
    parser.add_argument("--dates", help="comma-separated dates to refresh (backfills)")
    parser.add_argument("--redo", action="store_true", help="backfills: recompute stored dates too")
    parser.add_argument("--loads-per-version", type=int, default=1, help="activation snapshot: loads folded per step")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    name, root, out = args.job, args.input, args.output
    dates = [dt.date.fromisoformat(d) for d in args.dates.split(",")] if args.dates else None
    runners = {
        "training_set": run_training_set,
        "scoring_set": run_scoring_set,
        "point_in_time_audit": run_audit,
        "dedup_tx_headers": run_dedup,
        "quarantine_bad_keys": run_quarantine,
        "activation_propensity_model": run_model,
        "activation_scores": run_scores,
        "campaign_target_scores": run_target_scores,
        "inactive_user_erasure": run_erasure,
        "email_effect": run_email_effect,
        "feature_refresh": run_refresh,
        "propensity_model_selection": run_selection,
        "first_activation_snapshot": run_snapshot,
    }
    if name == "first_activation_snapshot":
        run_snapshot(spark, root, out, args.loads_per_version)
    elif name in runners:
        runners[name](spark, root, out)
    elif name in ("training_set_backfill", "scoring_set_backfill"):
        run_backfill(name, spark, root, out, dates, args.redo)
    elif name in STREAMS:
        if not args.checkpoint:
            parser.error("streams need --checkpoint")
        run_stream(name, spark, root, out, args.checkpoint, args.compact)
    elif name in TABLE_JOBS:
        result: DataFrame = TABLE_JOBS[name](spark, root)
        write_table(result, out)
    else:
        parser.error(f"unknown job {name}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
