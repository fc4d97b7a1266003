"""Explicit schemas of the nine loyalty-programme source tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(("user_id", L), ("registered_at", TS)),
    "app_activity": _schema(("user_key", S), ("ts", TS), ("product", S), ("loaded_at", TS)),
    "tx_headers": _schema(
        ("user_key", S),
        ("tx_id", S),
        ("tx_date", D),
        ("ts", TS),
        ("business", S),
        ("payment", S),
        ("amount", L),
        ("channel", S),
        ("authorizer", S),
        ("site", S),
        ("loaded_at", TS),
    ),
    "points_ledger": _schema(("user_key", S), ("tx_date", D), ("amount", L), ("movement", S)),
    "contacts": _schema(("contact_id", S), ("user_id", S)),
    "email_sent": _schema(("subscriber_key", S), ("ts", TS), ("event_type", S), ("job_id", L)),
    "email_opens": _schema(("subscriber_key", S), ("ts", TS), ("event_type", S), ("job_id", L)),
    "devices": _schema(("user_id", L), ("device_id", S), ("platform", S)),
    "app_events": _schema(("device_id", S), ("event_date", D), ("event_name", S), ("params", S)),
}

# Columns whose user key is a prefixed text key.
KEYED_TABLES = ("app_activity", "tx_headers", "points_ledger")
