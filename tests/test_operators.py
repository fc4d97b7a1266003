"""Operator rules on small rows built here, odd rows included (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from anchorline.config import DEFAULT, SkewParams
from anchorline.functions import round_ratio, user_id_from_key, user_id_from_text
from anchorline.operators import activation, features, transactions

V = DEFAULT.vocabulary
D = dt.date


def _tx(spark, rows):
    cols = "user_key string, tx_id string, tx_date string, ts string, business string, payment string, amount string, channel string, authorizer string"
    df = spark.createDataFrame(rows, cols)
    return df.select(
        "user_key",
        "tx_id",
        F.col("tx_date").cast("date").alias("tx_date"),
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        "business",
        "payment",
        F.col("amount").cast("bigint").alias("amount"),
        "channel",
        "authorizer",
    )


def test_user_keys_parse_after_an_unchecked_prefix(spark):
    keys = ["PERSONAS_12", "personas_12", "EMPRESAS_0012", "PERSONAS_ 12 ", "PERSONAS_", "PERSONAS_N/A",
            "PERSONAS_12O45", "PERSONAS-", "SIN_USUARIO", "PERSONAS_99999999999999999999", "PERSONAS_1.5", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(user_id_from_key(F.col("k"))).collect()]
    assert got == [12, 12, 12, 12, None, None, None, None, None, None, None, None]
    texts = spark.createDataFrame([(" 7",), ("007",), ("N/A",), (None,), ("7 7",)], "t string")
    assert [r[0] for r in texts.select(user_id_from_text(F.col("t"))).collect()] == [7, 7, None, None, None]


def test_rounding_is_half_away_from_zero_on_exact_ratios(spark):
    rows = [(23, 40, 2), (-5, 2, 0), (5, 2, 0), (2, 3, 3), (1, 0, 2), (None, 4, 0), (-1, 3, 3)]
    df = spark.createDataFrame(rows, "n long, d long, k int")
    got = [r[0] for r in df.select(*[round_ratio(F.col("n"), F.col("d"), 0)]).collect()]
    assert got[:4] == [1.0, -3.0, 3.0, 1.0] and got[4] is None and got[5] is None
    exact = [r[0] for r in df.where("k = 2 or k = 3").select(round_ratio(F.col("n"), F.col("d"), 3)).collect()]
    assert exact[0] == 0.575 and exact[1] == 0.667 and exact[2] is None and exact[3] == -0.333


def test_scope_keeps_exact_codes_only(spark):
    tx = _tx(
        spark,
        [
            ("PERSONAS_1", "a", "2024-05-01", None, "FUEL", "EFECTIVO", "1", "CAJA", "PERSONAS"),
            ("PERSONAS_1", "b", "2024-05-01", None, "kiosk", "EFECTIVO", "1", "CAJA", "PERSONAS"),
            ("PERSONAS_1", "c", "2024-05-01", None, "SHOP", "EFECTIVO", "1", "WEB", "PERSONAS"),
            ("PERSONAS_1", "d", "2024-05-01", None, "SHOP", "EFECTIVO", "1", None, "PERSONAS"),
            ("PERSONAS_1", "e", "2024-05-01", None, "KIOSK", "EFECTIVO", "1", "POSES", "EMPRESAS"),
            ("PERSONAS_1", "f", "2024-05-01", None, "KIOSK", "EFECTIVO", "1", "APPPERSONAS", None),
            ("PERSONAS_N/A", "g", "2024-05-01", None, "KIOSK", "EFECTIVO", "1", "APPPERSONAS", "PERSONAS"),
            ("PERSONAS_1", "h", "2023-12-31", None, "FUEL", "EFECTIVO", "1", "CAJA", "PERSONAS"),
        ],
    )
    rows = transactions.scope_transactions(tx, V, D(2024, 1, 1), D(2025, 5, 31)).collect()
    assert sorted((r.tx_id, r.user_id, r.category) for r in rows) == [("a", 1, "fuel"), ("g", None, "store")]


def _cohort(spark, rows):
    return spark.createDataFrame(rows, "user_id long, t0 date, label int")


def test_counts_and_shares_with_null_ids_and_amounts(spark):
    tx = _tx(
        spark,
        [
            ("PERSONAS_1", "a", "2025-03-01", "2025-03-01 08:00:00", "FUEL", "X", "10", "CAJA", "PERSONAS"),
            ("PERSONAS_1", "a", "2025-03-01", "2025-03-01 08:00:00", "FUEL", "X", "10", "CAJA", "PERSONAS"),
            ("PERSONAS_1", None, "2025-03-02", None, "SHOP", "X", None, "CAJA", "PERSONAS"),
            ("PERSONAS_1", "b", "2025-03-31", "2025-03-31 23:00:00", "KIOSK", "Y", "-3", "CAJA", "PERSONAS"),
            ("PERSONAS_1", "c", "2025-04-30", "2025-04-30 12:00:00", "FUEL", "Y", "4", "CAJA", "PERSONAS"),
        ],
    )
    cohort = _cohort(spark, [(1, D(2025, 4, 30), 1)])
    scoped = transactions.scope_transactions(tx, V, D(2024, 1, 1), D(2025, 5, 31))
    before = transactions.tx_before_anchor(scoped, cohort, SkewParams())
    row = features.transaction_features(before, V).first()
    # purchase c is on t0 and never counts; the NULL id row counts only above the share line
    assert (row.tx, row.tx_fuel, row.tx_store) == (2, 1, 1)
    # 2025-04-30 minus one month is 2025-03-30: b (03-31) is inside, a (03-01) is not
    assert (row.tx_1m, row.tx_3m, row.tx_6m) == (1, 2, 2)
    assert (row.spend, row.spend_fuel, row.spend_store) == (17, 20, -3)
    assert (row.avg_ticket_fuel, row.avg_ticket_store) == (10.0, -3.0)
    # weekend: 2025-03-01 (Sat) twice and 2025-03-02 (Sun) over 3 rows with an id
    assert row.weekend_share == 1.0
    assert row.peak_share == 0.667
    assert row.cross_sell == 1


def test_activation_before_registration_is_kept(spark):
    users = spark.createDataFrame([(1, "2024-06-01 10:00:00"), (2, None)], "user_id long, registered_at string").select(
        "user_id", F.col("registered_at").cast("timestamp_ntz").alias("registered_at")
    )
    activity = spark.createDataFrame(
        [("PERSONAS_1", "2024-05-20 09:00:00"), ("PERSONAS_2", "2024-05-20 09:00:00")], "user_key string, ts string"
    ).select("user_key", F.col("ts").cast("timestamp_ntz").alias("ts"))
    rows = activation.training_cohort(users, activity, D(2024, 1, 1), D(2025, 3, 1), D(2025, 6, 1)).collect()
    assert [(r.user_id, r.label, r.t0, r.days_to_anchor) for r in rows] == [(1, 1, D(2024, 5, 20), -12)]


def test_scoring_drops_users_active_on_the_as_of_day(spark):
    users = spark.createDataFrame(
        [(1, "2025-07-01 10:00:00"), (2, "2025-07-01 10:00:00"), (3, "2025-05-29 10:00:00")], "user_id long, registered_at string"
    ).select("user_id", F.col("registered_at").cast("timestamp_ntz").alias("registered_at"))
    activity = spark.createDataFrame(
        [("PERSONAS_1", "2025-09-30 23:59:00"), ("PERSONAS_2", "2025-10-01 00:00:00")], "user_key string, ts string"
    ).select("user_key", F.col("ts").cast("timestamp_ntz").alias("ts"))
    rows = activation.scoring_cohort(users, activity, D(2025, 9, 30), D(2025, 5, 30)).collect()
    assert [r.user_id for r in rows] == [2]


def test_preferred_payment_ranks_raw_names_and_null_last(spark):
    tx = _tx(
        spark,
        [
            ("PERSONAS_1", "a", "2025-01-01", None, "FUEL", "CREDITO POS", "1", "CAJA", "PERSONAS"),
            ("PERSONAS_1", "b", "2025-01-02", None, "FUEL", "TARJETA DE CREDITO", "1", "CAJA", "PERSONAS"),
            ("PERSONAS_1", "c", "2025-01-03", None, "FUEL", "EFECTIVO", "1", "CAJA", "PERSONAS"),
            ("PERSONAS_1", "c", "2025-01-03", None, "FUEL", "EFECTIVO", "2", "CAJA", "PERSONAS"),
            ("PERSONAS_2", "d", "2025-01-01", None, "FUEL", None, "1", "CAJA", "PERSONAS"),
            ("PERSONAS_2", "e", "2025-01-01", None, "FUEL", "GIFTCARD", "1", "CAJA", "PERSONAS"),
            ("PERSONAS_3", None, "2025-01-01", None, "FUEL", "EFECTIVO ", "1", "CAJA", "PERSONAS"),
        ],
    )
    cohort = _cohort(spark, [(1, D(2025, 6, 1), 0), (2, D(2025, 6, 1), 0), (3, D(2025, 6, 1), 0)])
    before = transactions.tx_before_anchor(transactions.scope_transactions(tx, V), cohort, SkewParams())
    got = {r.user_id: r.preferred_payment for r in features.preferred_payment(before, V).collect()}
    # three raw names with one purchase each: the smallest raw text wins, then it is folded
    assert got == {1: "CREDITO", 2: "GIFTCARD", 3: "EFECTIVO "}


def test_email_matches_are_not_deduplicated(spark):
    sent = spark.createDataFrame(
        [("abc", "2024-09-29 23:59:00", "Sent", 1), ("ABC", "2024-09-30 00:00:00", "Sent", 1), ("abc", "2024-09-01 00:00:00", "sent", 1)],
        "subscriber_key string, ts string, event_type string, job_id long",
    ).select("subscriber_key", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type", "job_id")
    opens = sent.limit(0)
    contacts = spark.createDataFrame([("AbC", "1"), ("abc", " 1"), ("xyz", "N/A")], "contact_id string, user_id string")
    log = features.email_event_log(sent, opens, V)
    row = features.email_engagement(log, contacts, _cohort(spark, [(1, D(2024, 9, 30), 1)])).first()
    # one send before t0, matched by two contact rows
    assert (row.emails_sent, row.emails_opened) == (2, 0)


def test_content_gate_is_case_sensitive_with_single_character_wildcards(spark):
    events = spark.createDataFrame(
        [
            ("d1", "2024-09-01", "visualizacionXcatalogo"),
            ("d1", "2024-09-01", "VISUALIZACION_PROMO_HOME"),
            ("d2", "2024-09-01", "visualizacion-promo_cupon"),
            ("d2", "2024-10-01", "visualizacion_cata"),
            ("d3", None, "visualizacion_cata"),
        ],
        "device_id string, event_date string, event_name string",
    ).select("device_id", F.col("event_date").cast("date").alias("event_date"), "event_name")
    devices = spark.createDataFrame([(1, "d1"), (2, "d2"), (1, "d2"), (3, "d3")], "user_id long, device_id string")
    cohort = _cohort(spark, [(1, D(2024, 9, 30), 1), (2, D(2024, 9, 30), 0), (3, D(2024, 9, 30), 0)])
    got = {tuple(r) for r in features.content_exposure(events, devices, cohort, V).drop("t0").collect()}
    assert got == {(1, 1, 1, 1), (2, 0, 1, 1)}


def test_empty_inputs_give_empty_groups(spark):
    tx = _tx(spark, [("PERSONAS_1", "a", "2025-01-01", None, "FUEL", "X", "1", "CAJA", "PERSONAS")]).limit(0)
    cohort = _cohort(spark, [(1, D(2025, 6, 1), 0)])
    before = transactions.tx_before_anchor(transactions.scope_transactions(tx, V), cohort, SkewParams())
    assert features.transaction_features(before, V).count() == 0
    assert features.preferred_payment(before, V).count() == 0
    assert transactions.key_day_gaps(transactions.scope_transactions(tx, V)).count() == 0


def test_sources_with_a_missing_or_mistyped_column_fail(spark):
    import tempfile

    import pytest

    from anchorline.sources import SchemaMismatch, read_table

    root = tempfile.mkdtemp(prefix="run-schema-")
    spark.createDataFrame([(1, "x")], "user_id long, registered_at string").write.parquet(f"{root}/users.parquet")
    spark.createDataFrame([("d1",)], "device_id string").write.parquet(f"{root}/devices.parquet")
    with pytest.raises(SchemaMismatch, match="registered_at is string"):
        read_table(spark, root, "users")
    with pytest.raises(SchemaMismatch, match="missing column user_id"):
        read_table(spark, root, "devices")


def test_round_ratio_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(11)
    rows = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6), rng.choice([0, 2, 3])) for _ in range(300)]
    rows += [(rng.randint(-10**12, 10**12), rng.randint(1, 10**9), rng.choice([0, 2, 3])) for _ in range(300)]
    rows += [(d // 2, d, 0) for d in (2_000_001, 10**9 - 1, 10**9)]  # just below a half, and a half
    rows += [(1, 2, 0), (-1, 2, 0), (5, 1000, 2), (-5, 1000, 2), (1, 8, 2)]
    df = spark.createDataFrame(rows, "n long, d long, k int")
    outs = {}
    for k in (0, 2, 3):
        part = df.where(F.col("k") == k).select("n", "d", round_ratio(F.col("n"), F.col("d"), k).alias("r"))
        outs.update({(r.n, r.d, k): r.r for r in part.collect()})

    def exact(n, d, k):
        q = Fraction(abs(n), d) * 10**k
        whole = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
        return (-whole if n < 0 else whole) / 10**k

    for n, d, k in rows:
        assert outs[(n, d, k)] == exact(n, d, k), (n, d, k)


def test_row_gaps_keep_every_row_and_one_positive_gap_per_later_day(spark):
    import os

    from anchorline.sources import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    scoped = transactions.scope_transactions(read_table(spark, root, "tx_headers"), V)
    gapped = transactions.with_row_gaps(scoped)
    assert gapped.count() == scoped.count()
    key_days = scoped.select("user_key", "tx_date").distinct().count()
    keys = scoped.select("user_key").distinct().count()
    assert gapped.where(F.col("gap_days") > 0).count() == key_days - keys
    assert gapped.where(F.col("gap_days").isNull()).count() == keys
