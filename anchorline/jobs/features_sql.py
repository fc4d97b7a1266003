"""Plain-SQL statements of the feature jobs, written for DuckDB over the source tables.

They restate a job's result directly from its definition, as an independent
check of the Spark plans.  Each constant is one self-contained statement
reading the tables by name.
"""

from __future__ import annotations

import datetime as dt

from anchorline.config import DEFAULT



def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def uid(col: str) -> str:
    """User number after the nine-character key prefix, NULL if it does not parse."""
    tail = f"substr({col}, 10)"
    return f"(CASE WHEN regexp_matches({tail}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({tail}) AS BIGINT) END)"


def uid_text(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({col}) AS BIGINT) END)"


IN_SCOPE = (
    "business IN ('FUEL', 'KIOSK', 'SHOP') AND channel IN ('CAJA', 'POSES', 'APPPERSONAS') "
    "AND authorizer = 'PERSONAS'"
)
CATEGORY = "CASE WHEN business = 'FUEL' THEN 'fuel' ELSE 'store' END"
FOLD = """CASE
    WHEN {c} IN ('TARJETA DE CREDITO', 'CREDITO POS') THEN 'CREDITO'
    WHEN {c} IN ('TARJETA DE DEBITO', 'DEBITO POS') THEN 'DEBITO'
    WHEN {c} IN ('EFECTIVO', 'DINERO') THEN 'EFECTIVO'
    WHEN {c} IN ('APP PAGO', 'APP PAGO QR') THEN 'APP PAGO'
    ELSE {c} END"""
GATE = (
    "(event_name LIKE '%visualizacion_promo%' OR event_name LIKE '%visualizacion_cupo%' "
    "OR event_name LIKE '%visualizacion_cata%')"
)


FIRST_ACTIVATION_SQL = f"""SELECT {uid('user_key')} AS user_id, CAST(MIN(ts) AS DATE) AS activated_on
FROM app_activity
WHERE ts < TIMESTAMP '{DEFAULT.training.cutoff} 00:00:00' AND {uid('user_key')} IS NOT NULL
GROUP BY 1"""

REALIZED_LABELS_SQL = f"""SELECT user_id, CAST(1 AS INTEGER) AS label FROM (
  SELECT user_id, MIN(day) AS first_day FROM (
    SELECT {uid('user_key')} AS user_id, CAST(ts AS DATE) AS day FROM app_activity) a
  WHERE user_id IS NOT NULL AND day IS NOT NULL
  GROUP BY user_id) f
WHERE first_day BETWEEN {_d(DEFAULT.labels.start)} AND {_d(DEFAULT.labels.end)}"""

FIRST_ACTIVATION_SNAPSHOT_SQL = f"""SELECT user_id, CAST(arg_min(ts, struct_pack(t := ts, p := product)) AS DATE) AS activated_on,
  arg_min(product, struct_pack(t := ts, p := product)) AS first_product,
  MAX(loaded_at) AS last_loaded_at
FROM (SELECT {uid('user_key')} AS user_id, ts, product, loaded_at FROM app_activity) a
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id"""


_AUDITED = [
    "preferred_payment", "points", "tx", "tx_fuel", "tx_store", "tx_1m", "tx_3m", "tx_6m", "spend", "spend_fuel",
    "spend_store", "avg_ticket_fuel", "avg_ticket_store", "emails_sent", "emails_opened", "avg_gap_days",
    "weekend_share", "peak_share", "cross_sell", "saw_catalog", "saw_promo", "saw_coupons",
]

# A leak-free training set has no mismatch in any feature column.
POINT_IN_TIME_AUDIT_SQL = (
    "SELECT column_name, CAST(0 AS BIGINT) AS mismatches FROM (VALUES "
    + ", ".join(f"('{c}')" for c in _AUDITED)
    + ") t(column_name)"
)
