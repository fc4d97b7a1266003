"""Streaming jobs resume from their checkpoint without losing or double counting rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from anchorline.sources import SCHEMAS
from anchorline.streaming import changelog, jobs


def _write(spark, table, rows, folder, name):
    schema = SCHEMAS[table]
    text = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in schema.fields))
    df = text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_points_balance_resumes(spark):
    # Made-up ledger movements landing in three files.
    base = tempfile.mkdtemp(prefix="run-stream-")
    land, out, ckpt = f"{base}/land", f"{base}/out", f"{base}/ckpt"
    _write(spark, "points_ledger", [("PERSONAS_1", "2025-01-01", "100", "ACUMULACION"), ("PERSONAS_2", None, None, "AJUSTE")], land, "p0")
    _write(spark, "points_ledger", [("personas_1", "2025-01-03", "-40", "CANJE"), ("PERSONAS_N/A", "2025-01-03", "5", "CANJE")], land, "p1")
    feed = jobs.read_feed(spark, f"{land}/*", "points_ledger", files_per_batch=1)
    jobs.stream_points_balance(feed, out, ckpt)
    first = {r.user_id: (r.balance, r.movements, r.last_movement) for r in jobs.read_points_balance(spark, out).collect()}
    assert first == {1: (60, 2, dt.date(2025, 1, 3)), 2: (0, 1, None)}
    _write(spark, "points_ledger", [("PERSONAS_0002", "2024-12-01", "7", "AJUSTE"), ("PERSONAS_1", "2025-01-01", "100", "ACUMULACION")], land, "p2")
    jobs.stream_points_balance(jobs.read_feed(spark, f"{land}/*", "points_ledger", 1), out, ckpt)
    jobs.stream_points_balance(jobs.read_feed(spark, f"{land}/*", "points_ledger", 1), out, ckpt)
    final = {r.user_id: (r.balance, r.movements) for r in jobs.read_points_balance(spark, out).collect()}
    assert final == {1: (160, 3), 2: (7, 2)}


def test_tx_dedup_drops_repeats_across_batches_and_restarts(spark):
    # Made-up purchase rows: a repeat lands in a later file, after a restart.
    base = tempfile.mkdtemp(prefix="run-stream-")
    land, out, ckpt = f"{base}/land", f"{base}/out", f"{base}/ckpt"
    row = ("PERSONAS_1", "FUEL-1", "2025-01-01", "2025-01-01 10:00:00", "FUEL", "EFECTIVO", "100", "CAJA", "PERSONAS", "S0001", "2025-01-01 12:00:00")
    split = row[:5] + ("DINERO", "50") + row[7:]
    _write(spark, "tx_headers", [row, row, split], land, "p0")
    jobs.stream_tx_dedup(jobs.read_feed(spark, f"{land}/*", "tx_headers", 1), out, ckpt)
    _write(spark, "tx_headers", [row], land, "p1")
    jobs.stream_tx_dedup(jobs.read_feed(spark, f"{land}/*", "tx_headers", 1), out, ckpt)
    stored = jobs.read_tx_dedup(spark, out)
    assert stored.count() == 2
    assert sorted(r.payment for r in stored.collect()) == ["DINERO", "EFECTIVO"]


def test_purchases_delivered_months_late_are_kept_once(spark):
    # Made-up purchases: one loaded in January is delivered after one loaded in March, then again.
    base = tempfile.mkdtemp(prefix="run-stream-")

    def row(tx_id, day):
        return ("PERSONAS_1", tx_id, day, f"{day} 10:00:00", "FUEL", "EFECTIVO", "100", "CAJA", "PERSONAS", "S1", f"{day} 12:00:00")

    for part, rows in enumerate([[row("F-2", "2025-03-01")], [row("F-1", "2025-01-01")], [row("F-1", "2025-01-01")]]):
        _write(spark, "tx_headers", rows, f"{base}/land", f"p{part}")
        feed = jobs.read_feed(spark, f"{base}/land/*", "tx_headers", 1)
        jobs.stream_tx_dedup(feed, f"{base}/rows", f"{base}/rows-state")
        jobs.stream_daily_site_spend(feed, f"{base}/sites", f"{base}/sites-state")
    assert sorted(r.tx_id for r in jobs.read_tx_dedup(spark, f"{base}/rows").collect()) == ["F-1", "F-2"]
    days = {r.tx_date: (r.spend, r.purchases) for r in jobs.read_daily_site_spend(spark, f"{base}/sites").collect()}
    assert days == {dt.date(2025, 1, 1): (100, 1), dt.date(2025, 3, 1): (100, 1)}


def test_sessions_merge_when_a_late_row_bridges_them(spark):
    # Made-up activity: two sessions 50 minutes apart, then a late row between them.
    base = tempfile.mkdtemp(prefix="run-stream-")
    land, out, ckpt = f"{base}/land", f"{base}/out", f"{base}/ckpt"
    _write(
        spark,
        "app_activity",
        [
            ("PERSONAS_1", "2025-01-01 10:00:00", "PUNTOS", "2025-01-01 11:00:00"),
            ("PERSONAS_1", "2025-01-01 10:50:00", "CUPONES", "2025-01-01 11:00:00"),
            ("PERSONAS_1", "2025-01-01 11:20:00", "CUPONES", "2025-01-01 12:00:00"),
        ],
        land,
        "p0",
    )
    jobs.stream_activity_sessions(jobs.read_feed(spark, f"{land}/*", "app_activity", 1), out, ckpt)
    assert jobs.read_activity_sessions(spark, out).count() == 2
    _write(spark, "app_activity", [("PERSONAS_1", "2025-01-01 10:25:00", "PERFIL", "2025-01-02 09:00:00")], land, "p1")
    jobs.stream_activity_sessions(jobs.read_feed(spark, f"{land}/*", "app_activity", 1), out, ckpt)
    rows = jobs.read_activity_sessions(spark, out).collect()
    assert len(rows) == 1
    assert (rows[0].events, rows[0].products) == (4, 3)


def test_sessions_count_distinct_products_by_value(spark):
    # Made-up activity with an empty product name and one holding a separator, across midnight of 1970.
    rows = [
        ("PERSONAS_1", "1969-12-31 23:45:00", "A|B", None),
        ("PERSONAS_1", "1970-01-01 00:15:00", "", None),
        ("PERSONAS_1", "1970-01-01 00:15:00", "A", None),
        ("PERSONAS_1", "1970-01-01 00:45:00.000001", "A", None),
        ("PERSONAS_2", None, "A", None),
    ]
    activity = spark.createDataFrame(rows, "user_key string, ts string, product string, loaded_at string")
    parts = jobs.session_parts(activity.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    got = [(r.session_start, r.events, r.products) for r in jobs.sessions(parts).orderBy("session_start").collect()]
    assert got == [(dt.datetime(1969, 12, 31, 23, 45), 3, 3), (dt.datetime(1970, 1, 1, 0, 45, 0, 1), 1, 1)]


def test_site_spend_updates_late_days_across_restarts(spark):
    # Made-up purchases: a split tender, an exact repeat in a later file, and a
    # late row for an earlier day arriving after a restart.
    base = tempfile.mkdtemp(prefix="run-stream-")
    land, out, ckpt = f"{base}/land", f"{base}/out", f"{base}/ckpt"

    def row(tx_id, day, payment, amount, site, loaded):
        return ("PERSONAS_1", tx_id, day, f"{day} 10:00:00", "FUEL", payment, amount, "CAJA", "PERSONAS", site, loaded)

    first = row("F-1", "2025-01-01", "EFECTIVO", "100", "S1", "2025-01-01 12:00:00")
    _write(spark, "tx_headers", [first, row("F-1", "2025-01-01", "DINERO", "50", "S1", "2025-01-01 12:00:00"),
                                 row("F-2", "2025-01-02", "EFECTIVO", "10", None, "2025-01-02 12:00:00")], land, "p0")
    jobs.stream_daily_site_spend(jobs.read_feed(spark, f"{land}/*", "tx_headers", 1), out, ckpt)
    _write(spark, "tx_headers", [first, row("F-3", "2025-01-01", "EFECTIVO", "7", "S1", "2025-01-03 12:00:00")], land, "p1")
    jobs.stream_daily_site_spend(jobs.read_feed(spark, f"{land}/*", "tx_headers", 1), out, ckpt)
    got = {(r.tx_date, r.site): (r.spend, r.purchases) for r in jobs.read_daily_site_spend(spark, out).collect()}
    assert got == {(dt.date(2025, 1, 1), "S1"): (157, 2), (dt.date(2025, 1, 2), None): (10, 1)}


def _purchases(first, last):
    """Made-up purchases, one a day, each also in the file after its own."""
    return [
        ("PERSONAS_1", f"F-{d}", f"2025-0{1 + d % 3}-11", "2025-01-01 10:00:00", "FUEL", "EFECTIVO", str(d), "CAJA", "PERSONAS", f"S{d % 2}", f"2025-0{1 + d % 3}-12 12:00:00")
        for d in range(first, last)
    ]


@pytest.mark.parametrize(
    ("job", "read"),
    [("stream_tx_dedup", jobs.read_tx_dedup), ("stream_daily_site_spend", jobs.read_daily_site_spend)],
)
def test_compaction_changes_no_row_and_streams_go_on(spark, tmp_path, job, read):
    land, out, plain = f"{tmp_path}/land", f"{tmp_path}/out", f"{tmp_path}/plain"

    def drain(path):
        getattr(jobs, job)(jobs.read_feed(spark, f"{land}/*", "tx_headers", 1), path, f"{path}-state")

    def rows(path):
        return sorted(map(repr, read(spark, path).collect()))

    for part in range(5):
        _write(spark, "tx_headers", _purchases(part, part + 2), land, f"p{part}")
    drain(out)
    found = rows(out)
    # A compaction that was stopped before Spark marked it complete.
    table = jobs.STORED[job][0]
    broken = f"{table.path(out)}/_compacted/through=9-x"
    spark.range(3).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert rows(out) == found
    before, after = jobs.compact(spark, job, out)
    assert rows(out) == found and 0 < after < before
    assert jobs.compact(spark, job, out) == (after, after) and rows(out) == found
    for part in range(5, 8):
        _write(spark, "tx_headers", _purchases(part - 3, part + 2), land, f"p{part}")
    drain(out)
    drain(plain)
    assert rows(out) == rows(plain) and rows(out) != found
    assert jobs.compact(spark, job, out)[1] <= before and rows(out) == rows(plain)


def test_a_batch_replayed_after_compaction_keeps_its_rows(spark, tmp_path):
    out = f"{tmp_path}/out"
    batches = [spark.createDataFrame([(u, b) for u in range(b, b + 3)], "user_id bigint, v bigint") for b in range(4)]
    for number, batch in enumerate(batches):
        changelog.write_batch(batch, out, number)
    schema, keys = "user_id bigint, v bigint", ["user_id"]
    want = sorted(changelog.read_current(spark, out, keys, schema).collect())
    assert changelog.compact(spark, out, schema, keys)
    changelog.write_batch(batches[3], out, 3)
    assert sorted(changelog.read_current(spark, out, keys, schema).collect()) == want
    changelog.write_batch(batches[0], out, 4)
    assert {r.user_id: r.v for r in changelog.read_current(spark, out, keys, schema).collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3}
