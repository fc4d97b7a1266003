"""Physical-plan checks and invariants of the feature matrices."""

from __future__ import annotations

from pyspark.sql import functions as F

from anchorline.config import DEFAULT
from anchorline.jobs import features as jobs
from anchorline.jobs import reports
from anchorline.operators.activation import first_activation
from anchorline.sources import read_table
from tests.conftest import data_dir, purchase_scans


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_plan_is_jvm_only_and_pair_free(spark):
    plan = _plan(jobs.training_set(spark, data_dir("sf0.01")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand"):
        assert banned not in plan, banned


def test_purchases_are_scanned_once_pruned_and_filtered(spark, stored_plans):
    matrix = _plan(jobs.training_set(spark, data_dir("sf0.01")))
    scans = purchase_scans([*stored_plans, matrix])
    assert len(scans) == 1
    assert "PushedFilters: [" in scans[0] and "IsNotNull(tx_date)" in scans[0]
    for unused in ("site", "loaded_at"):
        assert unused not in scans[0].split("ReadSchema")[-1]


def test_global_ranks_sort_only_per_range(spark):
    # The only window without a partition key is the one over per-range
    # totals (one row per range partition), never over the buyers.
    plan = _plan(reports.rfm_segments(spark, data_dir("sf0.01")))
    single = [line for line in plan.splitlines() if "Exchange SinglePartition" in line]
    windows = [line for line in plan.splitlines() if "Window [" in line and "partitionBy" not in line]
    assert len(single) <= 3
    assert all("_t" in w or "_p" in w for w in windows)


def test_trailing_counts_are_nested(spark):
    rows = jobs.training_set(spark, data_dir("odd")).where(
        ~((F.col("tx_1m") <= F.col("tx_3m")) & (F.col("tx_3m") <= F.col("tx_6m")) & (F.col("tx_6m") <= F.col("tx")))
    )
    assert rows.count() == 0


def test_t0_is_cutoff_exactly_when_label_is_zero(spark):
    df = jobs.training_set(spark, data_dir("odd"))
    bad = df.where((F.col("label") == 0) != (F.col("t0") == F.lit("2025-06-01").cast("date")))
    assert bad.count() == 0


def test_result_does_not_depend_on_partition_count(spark):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.training_set(spark, root).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, jobs.training_set(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_scoring_users_have_no_activity_up_to_as_of(spark):
    root = data_dir("odd")
    scored = jobs.scoring_set(spark, root).select("user_id")
    activity = read_table(spark, root, "app_activity")
    active = first_activation(activity, until=DEFAULT.scoring.as_of, inclusive=True)
    assert scored.join(active, "user_id").count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    outputs = []
    try:
        for zone in ("UTC", "America/Santiago"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            outputs.append(
                (
                    sorted(map(tuple, jobs.training_set(spark, root).collect())),
                    sorted(map(tuple, reports.late_arrival_report(spark, root).collect())),
                    sorted(map(tuple, jobs.email_event_log(spark, root).collect())),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert outputs[0] == outputs[1]
