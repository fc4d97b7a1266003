"""Hand-derived golden rows for training, scoring and realized labels.

All rows are made up for the test.  Dates follow the default windows
(training cutoff 2025-06-01, scoring as of 2025-09-30, outcome window
2025-10-01..07); tender spellings use a vocabulary of their own.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from anchorline.config import Settings, Vocabulary
from anchorline.plans import features as plans
from anchorline.sources import SCHEMAS, Sources

VOCAB = Vocabulary(
    payment_synonyms=(
        ("CREDITO", ("TARJETA DE CREDITO", "CREDITO TBK")),
        ("DEBITO", ("TARJETA DE DEBITO", "DEBITO TBK")),
        ("EFECTIVO", ("EFECTIVO", "DINERO")),
        ("APP", ("APP", "APP QR")),
    )
)
SETTINGS = Settings(vocabulary=VOCAB)

TS = "timestamp_ntz"


def _frame(spark, name, rows):
    schema = SCHEMAS[name]
    text = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in schema.fields))
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@pytest.fixture(scope="module")
def golden(spark):
    tx = []
    for key, tid, day, ts, business, payment, amount in [
        ("PERSONAS_1", "a1", "2024-03-30", "2024-03-30 07:00:00", "FUEL", "EFECTIVO", "1000"),
        ("PERSONAS_1", "a2", "2024-08-30", "2024-08-30 09:59:00", "FUEL", "EFECTIVO", "2001"),
        ("PERSONAS_1", "a3", "2024-09-01", "2024-09-01 10:00:00", "KIOSK", "CREDITO TBK", "300"),
        ("PERSONAS_1", "a4", "2024-09-01", None, "SHOP", "TARJETA DE CREDITO", "500"),
        ("PERSONAS_1", "a5", "2024-09-10", "2024-09-10 08:00:00", "OTHER", "EFECTIVO", "9999"),
        ("PERSONAS_1", "a6", "2024-09-30", "2024-09-30 08:00:00", "FUEL", "EFECTIVO", "9999"),
        ("PERSONAS_2", "b1", "2025-05-05", "2025-05-05 20:59:00", "FUEL", "DEBITO TBK", "100"),
        ("PERSONAS_2", "b1", "2025-05-05", "2025-05-05 20:59:00", "FUEL", "DEBITO TBK", "100"),
        ("PERSONAS_2", "b2", "2025-05-12", "2025-05-12 21:00:00", "FUEL", "DINERO", "200"),
        ("PERSONAS_3", "c1", "2024-06-03", "2024-06-03 12:00:00", "FUEL", "DINERO", "10"),
        ("PERSONAS_4", "d1", "2025-05-30", "2025-05-30 18:00:00", "KIOSK", None, "50"),
        ("PERSONAS_4", "d2", "2025-09-28", "2025-09-28 12:00:00", "KIOSK", None, "70"),
        ("PERSONAS_4", "d3", "2025-09-30", "2025-09-30 12:00:00", "FUEL", "DINERO", "9999"),
        ("PERSONAS_5", "e1", "2025-08-01", "2025-08-01 12:00:00", "FUEL", "DINERO", "10"),
        ("PERSONAS_5", "e2", "2025-08-02", "2025-08-02 12:00:00", "FUEL", "DINERO", "10"),
    ]:
        tx.append((key, tid, day, ts, business, payment, amount, "CAJA", "PERSONAS", None, "2025-11-01 00:00:00"))
    src = Sources(
        users=_frame(
            spark,
            "users",
            [
                ("1", "2024-02-01 10:00:00"),
                ("2", "2025-03-01 23:00:00"),
                ("3", "2024-05-01 10:00:00"),
                ("4", "2025-05-30 08:00:00"),
                ("5", "2025-07-01 10:00:00"),
            ],
        ),
        app_activity=_frame(
            spark,
            "app_activity",
            [
                ("PERSONAS_1", "2024-09-30 12:00:00", "PUNTOS", "2024-09-30 13:00:00"),
                ("PERSONAS_1", "2025-10-02 09:00:00", "PUNTOS", "2025-10-02 10:00:00"),
                ("PERSONAS_2", "2025-06-01 00:00:00", "PUNTOS", "2025-06-01 01:00:00"),
                ("PERSONAS_3", "2025-10-08 00:00:00", "PUNTOS", "2025-10-08 01:00:00"),
                ("PERSONAS_4", "2025-10-07 23:59:00", "PUNTOS", "2025-10-08 01:00:00"),
                ("PERSONAS_5", "2025-09-30 18:00:00", "PUNTOS", "2025-09-30 19:00:00"),
            ],
        ),
        tx_headers=_frame(spark, "tx_headers", tx),
        points_ledger=_frame(
            spark,
            "points_ledger",
            [
                ("PERSONAS_1", "2023-12-01", "100", "ACUMULACION"),
                ("PERSONAS_1", "2024-09-29", "-30", "CANJE"),
                ("PERSONAS_1", "2024-09-30", "500", "ACUMULACION"),
            ],
        ),
        contacts=_frame(spark, "contacts", [("AbC", "1"), ("dup", "2"), ("DUP", "2"), (None, "4")]),
        email_sent=_frame(
            spark,
            "email_sent",
            [
                ("abc", "2024-09-29 23:59:00", "Sent", "1"),
                ("ABC", "2024-09-30 00:00:00", "Sent", "1"),
                ("abc", "2024-09-01 10:00:00", "Bounce", "1"),
                ("dup", "2025-05-01 10:00:00", "Sent", "2"),
                (None, "2025-05-01 10:00:00", "Sent", "2"),
            ],
        ),
        email_opens=_frame(
            spark,
            "email_opens",
            [("ABC", "2024-09-29 23:59:00", "Open", "1"), ("ABC", "2024-09-29 23:59:00", "Open", "1")],
        ),
        devices=_frame(spark, "devices", [("1", "d1", "ios"), ("2", "d2", "ios"), ("4", "d2", "ios")]),
        app_events=_frame(
            spark,
            "app_events",
            [
                ("d1", "2024-09-01", "visualizacion_promo_cupon", None),
                ("d1", "2024-09-01", "click_catalogo", None),
                ("d2", "2025-05-31", "visualizacionXcatalogo", None),
            ],
        ),
    )
    return src


def test_training_rows(golden):
    rows = {r.user_id: r.asDict() for r in plans.training_set(golden, SETTINGS).collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert (one["label"], one["t0"], one["preferred_payment"], one["points"]) == (1, dt.date(2024, 9, 30), "EFECTIVO", 70)
    assert (one["tx"], one["tx_fuel"], one["tx_store"], one["tx_1m"], one["tx_3m"], one["tx_6m"]) == (4, 2, 2, 2, 3, 3)
    assert (one["spend"], one["spend_fuel"], one["spend_store"]) == (3801, 3001, 800)
    assert (one["avg_ticket_fuel"], one["avg_ticket_store"]) == (1501.0, 400.0)
    assert (one["emails_sent"], one["emails_opened"], one["avg_gap_days"]) == (1, 2, 77.5)
    assert (one["weekend_share"], one["peak_share"], one["cross_sell"]) == (0.75, 0.5, 1)
    assert (one["saw_catalog"], one["saw_promo"], one["saw_coupons"]) == (0, 1, 1)
    assert (two["label"], two["t0"], two["preferred_payment"], two["points"]) == (0, dt.date(2025, 6, 1), "DEBITO", 0)
    assert (two["tx"], two["tx_fuel"], two["tx_store"], two["tx_1m"], two["tx_3m"], two["tx_6m"]) == (2, 2, 0, 2, 2, 2)
    assert (two["spend"], two["spend_fuel"], two["spend_store"]) == (400, 400, None)
    assert (two["avg_ticket_fuel"], two["avg_ticket_store"]) == (133.0, None)
    assert (two["emails_sent"], two["emails_opened"], two["avg_gap_days"]) == (2, 0, 7.0)
    assert (two["weekend_share"], two["peak_share"], two["cross_sell"]) == (0.0, 0.667, 0)
    assert (two["saw_catalog"], two["saw_promo"], two["saw_coupons"]) == (1, 0, 0)


def test_scoring_rows(golden):
    rows = {r.user_id: r.asDict() for r in plans.scoring_set(golden, SETTINGS).collect()}
    assert set(rows) == {4}
    four = rows[4]
    assert (four["label"], four["preferred_payment"], four["points"]) == (0, None, 0)
    assert (four["tx"], four["tx_fuel"], four["tx_store"], four["tx_1m"], four["tx_3m"], four["tx_6m"]) == (2, 0, 2, 1, 1, 2)
    assert (four["spend"], four["spend_fuel"], four["spend_store"]) == (120, None, 120)
    assert (four["avg_ticket_fuel"], four["avg_ticket_store"]) == (None, 60.0)
    assert (four["emails_sent"], four["emails_opened"], four["avg_gap_days"]) == (0, 0, 121.0)
    assert (four["weekend_share"], four["peak_share"], four["cross_sell"]) == (0.5, 0.5, 0)
    assert (four["saw_catalog"], four["saw_promo"], four["saw_coupons"]) == (1, 0, 0)


def test_realized_labels(golden):
    assert [tuple(r) for r in plans.realized_labels(golden, SETTINGS).collect()] == [(4, 1)]
