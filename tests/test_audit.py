"""The audit finds planted leaks, also behind contacts and devices that users share."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from anchorline.operators import features
from anchorline.plans import audit
from anchorline.plans import features as plans
from anchorline.sources import SCHEMAS, Sources


def table(spark, name, rows):
    schema = SCHEMAS[name]
    texts = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in schema.fields))
    return texts.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@pytest.fixture
def shared(spark):
    """Made-up users 1 to 3 activate in March, April and not at all; they share a contact id and a device."""
    users = [("1", "2024-02-01"), ("2", "2024-02-01"), ("3", "2024-02-01"), ("4", "2024-02-01")]
    activity = [("PERSONAS_1", "2025-03-01", "PUNTOS", "2025-03-02"), ("PERSONAS_2", "2025-04-10", "PUNTOS", "2025-04-11")]
    purchases = [
        (f"PERSONAS_{u}", f"F-{u}{d}", f"2025-01-0{d}", None, "FUEL", None, "5", "CAJA", "PERSONAS", "S1", "2025-01-09")
        for u in range(1, 5)
        for d in (1, 2)
    ]
    # Events before, on and after the first anchor.
    days = ["2024-12-31", "2025-02-28", "2025-03-01", "2025-03-30", "2025-04-09"]
    mails = [("ct1", day, "Sent", "1") for day in days] + [("ct1", "2025-02-28", "Sent", "1")]
    return Sources(
        users=table(spark, "users", users),
        app_activity=table(spark, "app_activity", activity),
        tx_headers=table(spark, "tx_headers", purchases),
        points_ledger=table(spark, "points_ledger", []),
        contacts=table(spark, "contacts", [("CT1", "1"), ("ct1", " 2"), ("ct1", "3"), ("ct1", "3")]),
        email_sent=table(spark, "email_sent", mails),
        email_opens=table(spark, "email_opens", []),
        devices=table(spark, "devices", [("1", "d", "ios"), ("2", "d", "ios"), ("3", "d", "ios")]),
        app_events=table(spark, "app_events", [("d", "2025-03-01", "visualizacion_promo_home", None)]),
    )


def test_shared_events_count_for_each_user_up_to_their_anchor(shared):
    cohort = plans.training_cohort(shared)
    cut = plans.training_set(audit.truncated_sources(shared, cohort))
    assert {r.user_id: (r.emails_sent, r.saw_promo) for r in cut.collect()} == {1: (3, 0), 2: (6, 1), 3: (12, 1), 4: (0, 0)}
    assert {r.mismatches for r in audit.point_in_time_audit(shared).collect()} == {0}


def test_leaks_through_shared_contacts_and_devices_are_reported(shared, monkeypatch):
    def leaking(function, at):
        def run(*args, **options):
            late = args[at].withColumn("t0", F.date_add("t0", 1))
            args = [late if i == at else a for i, a in enumerate(args)]
            return function(*args, **options).withColumn("t0", F.date_sub("t0", 1))

        return run

    monkeypatch.setattr(features, "email_engagement", leaking(features.email_engagement, 2))
    monkeypatch.setattr(features, "content_exposure", leaking(features.content_exposure, 2))
    found = {r.column_name: r.mismatches for r in audit.point_in_time_audit(shared).collect() if r.mismatches}
    assert found == {"emails_sent": 1, "saw_promo": 1}
    assert dt.date(2025, 3, 1) in {r.t0 for r in plans.training_cohort(shared).collect()}
