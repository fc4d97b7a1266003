"""Erasure, saved models, the demand forecast and the effect of e-mails."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from anchorline.jobs import batch, reports
from anchorline.jobs import reports_sql as sql
from anchorline.operators import demand, propensity
from anchorline.plans import email_effect, erasure
from anchorline.plans import features as plans
from anchorline.sources import SCHEMAS, Sources, read_table, table_path
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasure_matches_sql_and_is_final(spark, scale, tmp_path):
    src = Sources.load(spark, data_dir(scale))
    report = erasure.erase_inactive_users(src, batch.INACTIVE_SINCE, str(tmp_path))
    assert_same_rows(report, sql.INACTIVE_USER_ERASURE_SQL, data_dir(scale))
    assert {r.table_name for r in report.collect() if r.erased} >= {"users", "contacts", "devices"}
    again = erasure.erase_inactive_users(Sources.load(spark, str(tmp_path)), batch.INACTIVE_SINCE, f"{tmp_path}/again")
    assert {r.erased for r in again.collect()} == {0}
    for name in SCHEMAS:
        left = read_table(spark, str(tmp_path), name).exceptAll(read_table(spark, data_dir(scale), name))
        assert left.isEmpty(), table_path(str(tmp_path), name)


def test_an_incomplete_erasure_fails(spark, monkeypatch, tmp_path):
    src = Sources.load(spark, data_dir("sf0.001"))
    monkeypatch.setattr(erasure, "erase", lambda tables, gone: tables)
    with pytest.raises(erasure.ErasureIncomplete):
        erasure.erase_inactive_users(src, batch.INACTIVE_SINCE, str(tmp_path))


def test_targets_are_scored_by_the_saved_model(spark, monkeypatch, tmp_path):
    src, store = Sources.load(spark, data_dir("sf0.001")), str(tmp_path)
    first = {r.user_id: (r.score, r.model_version) for r in batch.target_scores(src, store).collect()}
    # From now on nothing may be fitted; a version that was never finished is passed over.
    monkeypatch.setattr(propensity, "fit", None)
    spark.range(1).write.parquet(f"{store}/9999/pipeline")
    assert {r.user_id: (r.score, r.model_version) for r in batch.target_scores(src, store).collect()} == first
    wanted = plans.user_feature_snapshot(src).where("activated = 0 and tx >= 2")
    assert set(first) == {r.user_id for r in wanted.collect()} and first
    assert all(0 <= score <= 1 for score, _ in first.values()) and len({v for _, v in first.values()}) == 1
    _, model = propensity.load_latest(spark, store)
    with pytest.raises(ValueError, match="spend_fuel"):
        model.score(wanted.drop("spend_fuel"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_demand_forecast_beats_last_week(spark, scale):
    root = data_dir(scale)
    rows = reports.site_demand_forecast(spark, root).collect()
    scope = "business IN ('FUEL', 'KIOSK', 'SHOP') AND channel IN ('CAJA', 'POSES', 'APPPERSONAS') AND authorizer = 'PERSONAS' AND site IS NOT NULL"
    con = duck(root)
    daily = dict(
        ((site, day), n)
        for site, day, n in con.execute(f"SELECT site, tx_date, COUNT(DISTINCT tx_id) FROM tx_headers WHERE {scope} GROUP BY 1, 2").fetchall()
    )
    sites = {site for site, day in daily if day <= dt.date(2025, 9, 30)}
    days = [dt.date(2025, 10, d) for d in range(1, 8)]
    assert {(r.site, r.day): r.actual for r in rows} == {(s, d): daily.get((s, d), 0) for s in sites for d in days}
    assert len(rows) == 7 * len(sites) and all(r.forecast >= 0 for r in rows)
    naive = sum((daily.get((r.site, r.day - dt.timedelta(days=7)), 0) - r.actual) ** 2 for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) < naive
    # What happens after the history ends changes no forecast.
    tx = read_table(spark, root, "tx_headers")
    cut = demand.site_demand_forecast(tx.where("tx_date <= date'2025-09-30'"), reports.VOCAB).collect()
    assert {(r.site, r.day): r.forecast for r in cut} == pytest.approx({(r.site, r.day): r.forecast for r in rows})


@pytest.mark.parametrize("added", [0.0, 0.15])
def test_email_effect_is_recovered_despite_choice(spark, added):
    """Made-up users: buyers are mailed more often and activate more often anyway."""
    rng = np.random.default_rng(3)
    tx = rng.integers(0, 10, 12_000)
    mailed = rng.random(len(tx)) < 0.1 + 0.07 * tx
    outcome = rng.random(len(tx)) < 0.02 + 0.04 * tx + added * mailed
    rows = [(i, int(m), int(o), int(t)) for i, (m, o, t) in enumerate(zip(mailed, outcome, tx))]
    table = spark.createDataFrame(rows, "user_id bigint, mailed int, outcome int, tx bigint").withColumn("as_of", F.lit(dt.date(2025, 6, 30)))
    rest = {c: F.lit("EFECTIVO" if c == "preferred_payment" else 0) for c in plans.FEATURE_COLUMNS if c != "tx"}
    strata = email_effect.stratify(table.withColumns(rest))
    got = email_effect.effect(strata).first()
    assert got.low <= added <= got.high and got.high - got.low < 0.06
    assert got.mailed_rate - got.unmailed_rate > added + 0.05
    means = {r.feature: (r.mailed_mean, r.compared_mean) for r in email_effect.balance(strata).collect()}
    assert means["tx"][0] == pytest.approx(means["tx"][1], abs=0.1)


def test_equal_users_are_compared_directly(spark):
    rows = [(i, i % 3 == 0, i % 5 == 0) for i in range(300)]
    table = spark.createDataFrame(rows, "user_id bigint, m boolean, o boolean").select(
        "user_id", F.col("m").cast("int").alias("mailed"), F.col("o").cast("int").alias("outcome"), F.lit(dt.date(2025, 6, 30)).alias("as_of"),
        *[F.lit(None if c == "preferred_payment" else 1).cast("string" if c == "preferred_payment" else "int").alias(c) for c in plans.FEATURE_COLUMNS],
    )
    got = email_effect.effect(email_effect.stratify(table)).first()
    assert got.effect == pytest.approx(got.mailed_rate - got.unmailed_rate) and got.compared == got.mailed == 100
    alone = email_effect.effect(email_effect.stratify(table.where("mailed = 1"))).first()
    assert (alone.unmailed_rate, alone.compared, alone.effect, alone.low, alone.high) == (None, 0, None, None, None)
