"""Backfills, audit, snapshot maintenance, identity groups, model and skew helpers."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, SkewParams
from anchorline.jobs import batch as jobs
from anchorline.jobs import features_sql as sql
from anchorline.operators import identity, propensity, skew
from anchorline.operators.ranking import global_rank
from anchorline.plans import activation_snapshot, backfill
from anchorline.sources import SCHEMAS, Sources
from tests.conftest import assert_same_records, assert_same_rows, data_dir, duck, purchase_scans
from tests.user_features import Loyalty

SQL_CASES = {
    "first_activation_snapshot": sql.FIRST_ACTIVATION_SNAPSHOT_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_batch_job_matches_sql(spark, name):
    root = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, root), SQL_CASES[name], root)


def test_backfills_match_the_user_by_user_computation(spark):
    root = data_dir("sf0.001")
    facts = Loyalty(root)
    cutoffs = [dt.date(2025, m, 1) for m in range(1, 7)]
    want = [{"cutoff": d, **r} for d in cutoffs for r in facts.training_set(d)]
    assert_same_records(jobs.training_set_backfill(spark, root), want)
    dates = [dt.date(2025, 6, 30), dt.date(2025, 7, 31), dt.date(2025, 8, 31), dt.date(2025, 9, 30)]
    assert_same_records(jobs.scoring_set_backfill(spark, root), [{"as_of": d, **r} for d in dates for r in facts.scoring_set(d)])


def test_point_in_time_audit_is_clean(spark):
    root = data_dir("odd")
    assert_same_rows(jobs.point_in_time_audit(spark, root), sql.POINT_IN_TIME_AUDIT_SQL, root)


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for link, user in pairs:
        a, b = find(("u", user)), find(("l", link))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        if node[0] == "u":
            groups.setdefault(find(node), []).append(node[1])
    out = {}
    for members in groups.values():
        for u in members:
            out[u] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_components_match_union_find(spark, scale):
    root = data_dir(scale)
    con = duck(root)
    pairs = con.execute(
        "SELECT 'd:' || device_id, user_id FROM devices WHERE device_id IS NOT NULL "
        "UNION ALL SELECT 'c:' || lower(contact_id), TRY_CAST(trim(user_id) AS BIGINT) FROM contacts "
        "WHERE contact_id IS NOT NULL AND regexp_matches(user_id, '^\\s*[+-]?[0-9]+\\s*$')"
    ).fetchall()
    want = _union_find(pairs)
    got = {r.user_id: (r.component, r.size) for r in jobs.identity_components(spark, root).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path of 40 users linked pairwise: needs several propagation rounds.
    links = [(f"k{i}", i) for i in range(1, 41)] + [(f"k{i}", i + 1) for i in range(1, 40)]
    df = spark.createDataFrame(links, "link string, user_id long")
    rows = identity.connected_components(df, SkewParams(min_rows=2)).collect()
    assert {(r.component, r.size) for r in rows} == {(1, 40)}


def test_components_of_a_long_chain_with_shuffled_ids(spark):
    # 600 users in one path with ids in random order, plus a separate pair and a loner.
    import random

    ids = list(range(1, 601))
    random.Random(3).shuffle(ids)
    links = [(f"p{i}", ids[i]) for i in range(599)] + [(f"p{i}", ids[i + 1]) for i in range(599)]
    links += [("x", 1001), ("x", 1002), ("solo", 2000)]
    df = spark.createDataFrame(links, "link string, user_id long")
    got = {r.user_id: (r.component, r.size) for r in identity.connected_components(df, SkewParams(min_rows=3)).collect()}
    assert got == {**{u: (1, 600) for u in ids}, 1001: (1001, 2), 1002: (1001, 2), 2000: (2000, 1)}


def test_activation_snapshot_load_by_load(spark):
    # Made-up activity rows: three loads, a late row with an earlier time,
    # an exact repeat and keys that do not parse.
    rows = [
        ("PERSONAS_1", "2025-01-05 10:00:00", "PUNTOS", "2025-01-05 12:00:00"),
        ("PERSONAS_1", "2025-01-05 10:00:00", "PUNTOS", "2025-01-05 12:00:00"),
        ("PERSONAS_2", "2025-01-05 11:00:00", "CUPONES", "2025-01-05 13:00:00"),
        ("personas_1", "2025-01-06 09:00:00", "CATALOGO", "2025-01-06 10:00:00"),
        ("PERSONAS_0001", "2025-01-02 08:00:00", "PERFIL", "2025-01-07 08:00:00"),
        ("PERSONAS_N/A", "2025-01-01 08:00:00", "PERFIL", "2025-01-07 08:00:00"),
        (None, "2025-01-01 08:00:00", "PERFIL", "2025-01-07 08:00:00"),
        ("PERSONAS_2", None, "PERFIL", "2025-01-07 09:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_key string, ts string, product string, loaded_at string").select(
        "user_key",
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        "product",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    folder = tempfile.mkdtemp(prefix="run-snapshot-")
    days = list(activation_snapshot.load_days(df))
    partial = activation_snapshot.maintain(df, folder, days[:2]).collect()
    assert {r.user_id: r.activated_on for r in partial} == {1: dt.date(2025, 1, 5), 2: dt.date(2025, 1, 5)}
    final = {tuple(r) for r in activation_snapshot.maintain(df, folder).collect()}
    again = {tuple(r) for r in activation_snapshot.maintain(df, folder).collect()}
    batch = {tuple(r) for r in activation_snapshot.first_activation_snapshot(df).collect()}
    assert final == batch == again
    folded = tempfile.mkdtemp(prefix="run-snapshot-")
    assert {tuple(r) for r in activation_snapshot.maintain(df, folded, loads_per_version=2).collect()} == batch
    one = {r[0]: r for r in final}
    assert one[1][1] == dt.date(2025, 1, 2) and one[1][2] == "PERFIL"
    assert one[2][3] == dt.datetime(2025, 1, 5, 13)


def test_activation_snapshot_merges_rows_that_arrive_on_applied_days(spark):
    # Made-up activity: after a first run, one row arrives on the same load day and one on an older day.
    rows = [("PERSONAS_1", "2025-01-05 10:00:00", "PUNTOS", "2025-01-05 12:00:00"),
            ("PERSONAS_2", "2025-01-05 10:00:00", "PUNTOS", "2025-01-05 13:00:00"),
            ("PERSONAS_3", "2025-01-03 10:00:00", "PUNTOS", "2025-01-03 13:00:00")]
    df = spark.createDataFrame(rows, "user_key string, ts string, product string, loaded_at string").selectExpr(
        "user_key", "cast(ts as timestamp_ntz) ts", "product", "cast(loaded_at as timestamp_ntz) loaded_at"
    )
    folder = tempfile.mkdtemp(prefix="run-snapshot-")
    assert activation_snapshot.maintain(df.where("user_key = 'PERSONAS_1'"), folder).count() == 1
    assert {r.user_id for r in activation_snapshot.maintain(df, folder).collect()} == {1, 2, 3}


def test_auc_is_exact_with_many_distinct_scores(spark):
    rng = random.Random(5)
    rows = [(round(rng.random(), 4), int(rng.random() < 0.3)) for _ in range(20_000)]
    ranks = pd.Series([s for s, _ in rows]).rank()
    labels = pd.Series([y for _, y in rows])
    pos = labels.sum()
    want = (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(rows) - pos))
    scored = spark.createDataFrame([(float(s), y) for s, y in rows], "score double, label int")
    assert propensity.auc(scored) == pytest.approx(want, abs=1e-12)


def test_backfill_refresh_writes_missing_partitions(spark):
    src = Sources.load(spark, data_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="run-backfill-") + "/scoring"
    dates = backfill.SCORING_AS_OF
    assert backfill.refresh(src, path, "as_of", dates[:2], backfill.scoring_set_backfill) == list(dates[:2])
    assert backfill.refresh(src, path, "as_of", dates, backfill.scoring_set_backfill) == list(dates[2:])
    stored = spark.read.parquet(path)
    expected = backfill.scoring_set_backfill(src, dates)
    assert stored.count() == expected.count()
    # A date without rows any more loses its stored ones, and no other date does.
    per_date = {r[0]: r[1] for r in stored.groupBy("as_of").count().collect()}
    last = max(per_date)
    nobody = src.replace(users=src.users.limit(0))
    backfill.refresh(nobody, path, "as_of", [last], backfill.scoring_set_backfill, only_missing=False)
    left = {r[0]: r[1] for r in spark.read.parquet(path).groupBy("as_of").count().collect()}
    assert left == {d: n for d, n in per_date.items() if d != last}


def test_backfill_reads_the_purchases_once(spark, stored_plans):
    stacked = backfill.training_set_backfill(Sources.load(spark, data_dir("sf0.001")))
    plan = stacked._jdf.queryExecution().executedPlan().toString()
    assert len(purchase_scans([*stored_plans, plan])) == 1


def test_propensity_model_quality(spark):
    row = jobs.activation_propensity_model(spark, data_dir("sf0.01")).first()
    assert row.train_rows + row.holdout_rows > 0
    assert row.holdout_auc > 0.5


def test_scores_are_probabilities_with_dense_ranks(spark):
    rows = jobs.activation_scores(spark, data_dir("sf0.01")).collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    best = sorted(rows, key=lambda r: (-r.score, r.user_id))
    assert [r.user_id for r in best] == [r.user_id for r in sorted(rows, key=lambda r: r.rank)]


def test_split_hot_join_equals_plain_join(spark):
    facts = spark.createDataFrame(
        [(1, "a")] * 50 + [(2, "b"), (3, "c"), (None, "d"), (4, "e")], "k long, v string"
    )
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "k long, name string")
    tight = SkewParams(min_rows=10)
    assert skew.hot_keys(facts, "k", tight) == [1]
    for how in ("inner", "left"):
        got = sorted(skew.split_hot_join(facts, dim, "k", tight, how=how).collect(), key=repr)
        want = sorted(facts.join(dim, "k", how).collect(), key=repr)
        assert got == want


def test_every_key_above_a_partition_share_is_hot(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        facts = spark.range(4000).selectExpr("if(id < 3600, id % 40, id) as k")
        assert sorted(skew.hot_keys(facts, "k", SkewParams(min_rows=10))) == list(range(40))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_expand_counts_repeats_rows(spark):
    df = spark.createDataFrame([("x", 5), ("y", 1), ("z", 12)], "v string, n long")
    out = skew.expand_counts(df, "n", chunk=4).groupBy("v").agg(
        F.count(F.lit(1)).alias("c"), F.min("_copy").alias("lo"), F.max("_copy").alias("hi")
    )
    assert {(r.v, r.c, r.lo, r.hi) for r in out.collect()} == {("x", 5, 1, 5), ("y", 1, 1, 1), ("z", 12, 1, 12)}


def test_global_rank_matches_sql_rank(spark):
    values = [5, 3, 3, 9, 1, 3, 7, 7, 2] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.r for r in global_rank(df, "v", "r", descending=True, partitions=3).collect()}
    want = pd.Series(values).rank(method="min", ascending=False).astype(int)
    assert got == {i: int(want[i]) for i in range(len(values))}


def test_rank_columns_match_sql_rank(spark):
    from anchorline.operators.ranking import rank_columns

    a = [5, 3, 3, 9, 1, 3, 7, 7, 2] * 3
    b = [1, 1, 2, 2, 3, 3, 4, 4, 5] * 3
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(a, b))], "id long, a long, b long")
    got = {r.id: (r.ra, r.rb) for r in rank_columns(df, {"ra": ("a", True), "rb": ("b", False)}, partitions=4).collect()}
    ra = pd.Series(a).rank(method="min", ascending=False).astype(int)
    rb = pd.Series(b).rank(method="min", ascending=True).astype(int)
    assert got == {i: (int(ra[i]), int(rb[i])) for i in range(len(a))}


def test_audit_truncation_removes_only_post_anchor_facts(spark):
    from anchorline.functions import user_id_from_key
    from anchorline.plans import audit
    from anchorline.plans import features as plans

    src = Sources.load(spark, data_dir("odd"))
    cohort = plans.training_cohort(src).select("user_id", "t0")
    cut = audit.truncated_sources(src, cohort)

    def after_t0(tx):
        keyed = tx.withColumn("user_id", user_id_from_key(F.col("user_key")))
        return keyed.join(cohort, "user_id").where(F.col("tx_date") >= F.col("t0")).count()

    removed = after_t0(src.tx_headers)
    assert removed > 0 and after_t0(cut.tx_headers) == 0
    assert src.tx_headers.count() - cut.tx_headers.count() == removed
    bad = spark.createDataFrame([("tx", 0), ("points", 3)], "column_name string, mismatches long")
    with pytest.raises(audit.PointInTimeLeak, match="points=3"):
        audit.assert_no_leak(bad)


def test_explanations_match_a_numpy_brute_force(spark):
    import numpy as np

    from anchorline.operators import propensity
    from anchorline.plans import features as plans
    from pyspark.ml.functions import vector_to_array

    src = Sources.load(spark, data_dir("sf0.01"))
    model = propensity.fit(plans.training_set(src))
    scoring = plans.scoring_set(src)
    got = {r.user_id: (r.feature_1, r.feature_2, r.feature_3) for r in propensity.explanations(model, scoring).collect()}
    names = propensity.input_names(model)
    coef = model.pipeline.stages[-1].coefficients.toArray()
    rows = model.score(scoring).select("user_id", vector_to_array("features").alias("x")).collect()
    assert rows and len(got) == len(rows)
    for r in rows:
        w = np.abs(np.array(r.x) * coef)
        order = sorted(range(len(names)), key=lambda i: (-w[i], names[i]))
        assert got[r.user_id] == tuple(names[i] for i in order[:3])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_load_impact_counts_changed_rows(spark, scale, tmp_path):
    """Against feature rows worked out user by user, with and without the late rows."""
    root = data_dir(scale)
    con = duck(root)
    for table in SCHEMAS:
        late = "WHERE loaded_at < DATE '2025-06-01'" if table in ("tx_headers", "app_activity") else ""
        con.execute(f"COPY (SELECT * FROM {table} {late}) TO '{tmp_path}/{table}.parquet'")
    full, late_free = Loyalty(root).training_set(), Loyalty(str(tmp_path))
    since = DEFAULT.training.history_start
    in_time = {c["user_id"]: c | late_free.features(c["user_id"], c["t0"], since) for c in late_free.training_cohort()}
    want = [
        {"column_name": c, "training_rows": len(full), "changed": sum(r[c] != in_time[r["user_id"]][c] for r in full)}
        for c in full[0].keys() - {"user_id"}
    ]
    assert_same_records(jobs.late_load_impact(spark, root), want)
