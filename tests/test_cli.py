"""The command-line runner performs each job's bookkeeping."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from anchorline import cli
from tests.conftest import data_dir


def _out():
    return tempfile.mkdtemp(prefix="run-cli-")


def test_training_set_writes_table_run_record_and_bad_keys(spark):
    out = _out()
    root = data_dir("sf0.001")
    assert cli.main(["training_set", "--input", root, "--output", out]) == 0
    table = spark.read.parquet(f"{out}/table")
    record = json.loads(open(glob.glob(f"{out}/run/part-*")[0]).read())
    assert record["rows"] == table.count() > 0
    assert record["cutoff"] == "2025-06-01" and record["trailing_months"] == [1, 3, 6]
    bad = spark.read.parquet(f"{out}/bad_keys")
    assert bad.count() == sum(record["bad_key_rows"].values()) > 0
    # a second run replaces the first
    assert cli.main(["training_set", "--input", root, "--output", out]) == 0
    assert spark.read.parquet(f"{out}/table").count() == record["rows"]


def test_backfill_refreshes_only_missing_dates(spark, capsys):
    out = _out() + "/scoring"
    root = data_dir("sf0.001")
    cli.main(["scoring_set_backfill", "--input", root, "--output", out, "--dates", "2025-07-31"])
    cli.main(["scoring_set_backfill", "--input", root, "--output", out])
    printed = capsys.readouterr().out
    assert "wrote 2025-07-31" in printed and "wrote 2025-06-30, 2025-08-31, 2025-09-30" in printed
    assert sorted(os.listdir(out))[:4] == ["as_of=2025-06-30", "as_of=2025-07-31", "as_of=2025-08-31", "as_of=2025-09-30"]


def test_dedup_is_partitioned_by_month_and_rerunnable(spark):
    out = _out()
    root = data_dir("sf0.001")
    cli.main(["dedup_tx_headers", "--input", root, "--output", out])
    first = spark.read.parquet(out).count()
    cli.main(["dedup_tx_headers", "--input", root, "--output", out])
    assert spark.read.parquet(out).count() == first
    assert any(name.startswith("tx_month=") for name in os.listdir(out))


def test_model_is_saved_with_features_and_metrics(spark):
    out = _out()
    cli.main(["activation_propensity_model", "--input", data_dir("sf0.01"), "--output", out])
    assert os.path.isdir(f"{out}/model/stages")
    features = [json.loads(line)["feature"] for f in glob.glob(f"{out}/features/part-*") for line in open(f)]
    assert "preferred_payment" in features and "t0" not in features
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics.holdout_auc > 0.5


def test_scores_are_stamped_with_the_saved_model_version(spark):
    out = _out()
    cli.main(["activation_scores", "--input", data_dir("sf0.01"), "--output", out])
    scores = spark.read.parquet(f"{out}/scores")
    versions = {r.model_version for r in scores.select("model_version").distinct().collect()}
    assert len(versions) == 1 and os.listdir(f"{out}/models") == list(versions)
    assert scores.count() > 0


def test_quarantine_writes_rows_apart_from_counts(spark):
    out = _out()
    cli.main(["quarantine_bad_keys", "--input", data_dir("odd"), "--output", out])
    rows = spark.read.parquet(f"{out}/rows")
    counts = spark.read.parquet(f"{out}/counts")
    assert rows.count() == counts.agg({"rows": "sum"}).first()[0] > 0
    assert {r.reason for r in counts.select("reason").distinct().collect()} == {"null", "unparsable"}


def test_stream_job_drains_landing_folder_and_resumes(spark):
    from pyspark.sql import functions as F

    from anchorline.sources import SCHEMAS
    from anchorline.streaming import jobs

    base = _out()
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    cols = ", ".join(f"{f.name} string" for f in SCHEMAS["points_ledger"].fields)

    def land(rows, name):
        # Made-up ledger movements for the test.
        df = spark.createDataFrame(rows, cols).select(
            "user_key", F.col("tx_date").cast("date").alias("tx_date"), F.col("amount").cast("bigint").alias("amount"), "movement"
        )
        df.coalesce(1).write.parquet(f"{landing}/points_ledger/{name}")

    land([("PERSONAS_5", "2025-02-01", "40", "ACUMULACION")], "p0")
    args = ["stream_points_balance", "--input", landing, "--output", out, "--checkpoint", ckpt]
    cli.main(args)
    land([("PERSONAS_5", "2025-02-03", "-15", "CANJE")], "p1")
    cli.main(args)
    row = jobs.read_points_balance(spark, out).first()
    assert (row.user_id, row.balance, row.movements) == (5, 25, 2)
