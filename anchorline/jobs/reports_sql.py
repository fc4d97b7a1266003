"""Plain-SQL statements of the report and bridge jobs, for DuckDB over the source tables.

Sketch-based jobs (approximate distinct counts and quantiles) have no SQL
statement here: their results are checked against exact values with the
stated error bounds instead.
"""

from __future__ import annotations

from anchorline.jobs.features_sql import CATEGORY, FOLD, GATE, IN_SCOPE, uid, uid_text

DEDUP_SCOPE = f"(SELECT DISTINCT * FROM tx_headers WHERE {IN_SCOPE})"

DAILY_BUSINESS_SUMMARY_SQL = f"""SELECT tx_date, {CATEGORY} AS category,
  COUNT(DISTINCT tx_id) AS purchases,
  COUNT(DISTINCT {uid('user_key')}) AS buyers,
  CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS spend
FROM {DEDUP_SCOPE} t
GROUP BY 1, 2"""

MONTHLY_ACTIVE_BUYERS_SQL = f"""WITH m AS (
  SELECT DISTINCT {uid('user_key')} AS user_id, CAST(date_trunc('month', tx_date) AS DATE) AS month
  FROM tx_headers WHERE {IN_SCOPE} AND {uid('user_key')} IS NOT NULL),
f AS (SELECT user_id, MIN(month) AS first_month FROM m GROUP BY user_id)
SELECT m.month, COUNT(*) AS active,
  COUNT(CASE WHEN m.month = f.first_month THEN 1 END) AS new,
  COUNT(*) - COUNT(CASE WHEN m.month = f.first_month THEN 1 END) AS returning
FROM m JOIN f USING (user_id) GROUP BY m.month"""

_FIRST_ACT = f"""SELECT user_id, MIN(day) AS act FROM (
    SELECT {uid('user_key')} AS user_id, CAST(ts AS DATE) AS day FROM app_activity) a
  WHERE user_id IS NOT NULL AND day IS NOT NULL GROUP BY user_id"""

ACTIVATION_FUNNEL_SQL = f"""WITH act AS ({_FIRST_ACT}),
r AS (SELECT user_id, CAST(registered_at AS DATE) AS reg FROM users WHERE registered_at IS NOT NULL)
SELECT CAST(date_trunc('month', r.reg) AS DATE) AS month,
  COUNT(*) AS registered,
  COUNT(CASE WHEN date_diff('day', r.reg, a.act) BETWEEN 0 AND 30 THEN 1 END) AS within_30,
  COUNT(CASE WHEN date_diff('day', r.reg, a.act) BETWEEN 0 AND 90 THEN 1 END) AS within_90,
  COUNT(CASE WHEN a.act < r.reg THEN 1 END) AS early,
  COUNT(CASE WHEN a.act IS NULL THEN 1 END) AS never
FROM r LEFT JOIN act a USING (user_id) GROUP BY 1"""

TOP_SITES_BY_MONTH_SQL = f"""SELECT month, CAST(rnk AS INTEGER) AS rank, site, spend, purchases FROM (
  SELECT month, site, spend, purchases,
    ROW_NUMBER() OVER (PARTITION BY month ORDER BY spend DESC, site ASC) AS rnk
  FROM (
    SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, site,
      CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS spend, COUNT(DISTINCT tx_id) AS purchases
    FROM {DEDUP_SCOPE} t WHERE site IS NOT NULL GROUP BY 1, 2) s) r
WHERE rnk <= 10"""

PAYMENT_MIX_BY_MONTH_SQL = f"""WITH r AS (
  SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, {FOLD.format(c='payment')} AS tender, tx_id
  FROM tx_headers WHERE {IN_SCOPE} AND tx_id IS NOT NULL),
m AS (SELECT month, COUNT(DISTINCT tx_id) AS n FROM r GROUP BY month)
SELECT r.month, r.tender, COUNT(DISTINCT r.tx_id) AS purchases,
  CAST(COUNT(DISTINCT r.tx_id) AS DOUBLE) / MAX(m.n) AS share
FROM r JOIN m USING (month) GROUP BY r.month, r.tender"""

EMAIL_JOB_ENGAGEMENT_SQL = """WITH s AS (
  SELECT job_id, COUNT(*) AS sends, COUNT(DISTINCT lower(subscriber_key)) AS recipients
  FROM (SELECT DISTINCT * FROM email_sent WHERE event_type = 'Sent') x GROUP BY job_id),
o AS (
  SELECT job_id, COUNT(*) AS opens, COUNT(DISTINCT lower(subscriber_key)) AS openers
  FROM (SELECT DISTINCT * FROM email_opens WHERE event_type = 'Open') x GROUP BY job_id)
SELECT COALESCE(s.job_id, o.job_id) AS job_id,
  COALESCE(s.sends, 0) AS sends, COALESCE(o.opens, 0) AS opens,
  COALESCE(s.recipients, 0) AS recipients, COALESCE(o.openers, 0) AS openers,
  CASE WHEN COALESCE(s.recipients, 0) > 0 THEN CAST(COALESCE(o.openers, 0) AS DOUBLE) / s.recipients END AS open_rate
FROM s FULL OUTER JOIN o ON s.job_id = o.job_id"""

POINTS_RUNNING_BALANCE_SQL = f"""WITH d AS (
  SELECT user_id, tx_date, CAST(SUM(COALESCE(amount, 0)) AS BIGINT) AS net, COUNT(*) AS movements
  FROM (SELECT {uid('user_key')} AS user_id, tx_date, amount FROM points_ledger) l
  WHERE user_id IS NOT NULL AND tx_date IS NOT NULL GROUP BY 1, 2)
SELECT user_id, tx_date, net,
  CAST(SUM(net) OVER (PARTITION BY user_id ORDER BY tx_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS balance,
  movements
FROM d"""

EVENT_GATE_COUNTS_SQL = f"""SELECT event_name, COUNT(*) AS rows, COUNT(DISTINCT device_id) AS devices,
  CAST(COALESCE(CASE WHEN {GATE} THEN 1 ELSE 0 END, 0) AS INTEGER) AS gated,
  CAST(COALESCE(CASE WHEN strpos(event_name, 'cata') > 0 THEN 1 ELSE 0 END, 0) AS INTEGER) AS is_catalog,
  CAST(COALESCE(CASE WHEN strpos(event_name, 'cup') > 0 THEN 1 ELSE 0 END, 0) AS INTEGER) AS is_coupon,
  CAST(COALESCE(CASE WHEN strpos(event_name, 'promo') > 0 THEN 1 ELSE 0 END, 0) AS INTEGER) AS is_promo
FROM app_events GROUP BY event_name"""

WEEKDAY_HOUR_PROFILE_SQL = f"""SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
  COUNT(*) AS rows, COUNT(DISTINCT tx_id) AS purchases
FROM {DEDUP_SCOPE} t WHERE ts IS NOT NULL GROUP BY 1, 2"""

PURCHASE_GAP_HISTOGRAM_SQL = f"""WITH g AS (
  SELECT user_key, date_diff('day', LAG(tx_date) OVER (PARTITION BY user_key ORDER BY tx_date), tx_date) AS gap
  FROM tx_headers WHERE {IN_SCOPE} AND user_key IS NOT NULL)
SELECT CAST(LEAST(gap, 90) AS INTEGER) AS gap_days, COUNT(*) AS rows, COUNT(DISTINCT user_key) AS keys
FROM g WHERE gap > 0 GROUP BY 1"""

LAPSED_BUYERS_SQL = f"""WITH r AS (
  SELECT {uid('user_key')} AS user_id, tx_id, tx_date, amount FROM {DEDUP_SCOPE} t)
SELECT user_id, MAX(tx_date) AS last_purchase,
  COUNT(DISTINCT CASE WHEN tx_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' THEN tx_id END) AS purchases_h1,
  CAST(COALESCE(SUM(CASE WHEN tx_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' THEN amount END), 0) AS BIGINT)
    AS spend_h1
FROM r WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING COUNT(CASE WHEN tx_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' THEN 1 END) > 0
   AND MAX(tx_date) < DATE '2025-07-01'"""

RFM_SEGMENTS_SQL = f"""WITH p AS (
  SELECT user_id, CAST(date_diff('day', MAX(tx_date), DATE '2025-10-01') AS INTEGER) AS recency,
    COUNT(DISTINCT tx_id) AS frequency, CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS monetary
  FROM (SELECT {uid('user_key')} AS user_id, tx_id, tx_date, amount FROM {DEDUP_SCOPE} t) r
  WHERE user_id IS NOT NULL AND tx_date BETWEEN DATE '2024-10-01' AND DATE '2025-09-30'
  GROUP BY user_id),
k AS (
  SELECT *, RANK() OVER (ORDER BY recency DESC) AS rr, RANK() OVER (ORDER BY frequency) AS rf,
    RANK() OVER (ORDER BY monetary) AS rm, COUNT(*) OVER () AS n FROM p)
SELECT user_id, recency, frequency, monetary,
  CAST(1 + (5 * (rr - 1)) // n AS INTEGER) AS r_score,
  CAST(1 + (5 * (rf - 1)) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * (rm - 1)) // n AS INTEGER) AS m_score
FROM k"""

LATE_ARRIVAL_REPORT_SQL = """SELECT 'app_activity' AS table_name, CAST(loaded_at AS DATE) AS load_day, COUNT(*) AS rows,
  COUNT(CASE WHEN epoch_us(loaded_at) - epoch_us(ts) > 86400000000 THEN 1 END) AS late_rows,
  CAST(MAX(floor((epoch_us(loaded_at) - epoch_us(ts)) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM app_activity GROUP BY 1, 2
UNION ALL
SELECT 'tx_headers', CAST(loaded_at AS DATE), COUNT(*),
  COUNT(CASE WHEN epoch_us(loaded_at) - epoch_us(COALESCE(ts, CAST(tx_date AS TIMESTAMP))) > 86400000000 THEN 1 END),
  CAST(MAX(floor((epoch_us(loaded_at) - epoch_us(COALESCE(ts, CAST(tx_date AS TIMESTAMP)))) / 86400000000.0)) AS BIGINT)
FROM tx_headers GROUP BY 1, 2"""


def _skew_part(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(rnk AS INTEGER) AS rank, key_value, rows, CAST(rows AS DOUBLE) / total AS share
FROM (SELECT {key} AS key_value, COUNT(*) AS rows,
        ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {key} ASC) AS rnk,
        (SELECT COUNT(*) FROM {table}) AS total
      FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}) c
WHERE rnk <= 5"""


KEY_SKEW_REPORT_SQL = "\nUNION ALL\n".join(
    _skew_part(t, k)
    for t, k in (
        ("tx_headers", "user_key"),
        ("app_activity", "user_key"),
        ("points_ledger", "user_key"),
        ("app_events", "device_id"),
    )
)

REGISTRATION_RETENTION_SQL = f"""WITH c AS (
  SELECT user_id, CAST(date_trunc('month', CAST(registered_at AS DATE)) AS DATE) AS cohort_month
  FROM users WHERE registered_at IS NOT NULL),
b AS (
  SELECT DISTINCT {uid('user_key')} AS user_id, CAST(date_trunc('month', tx_date) AS DATE) AS month
  FROM tx_headers WHERE {IN_SCOPE}),
g AS (SELECT c.*, CAST(k AS INTEGER) AS k FROM c, range(0, 7) r(k))
SELECT g.cohort_month, g.k, COUNT(*) AS registered, COUNT(b.user_id) AS buyers,
  CAST(COUNT(b.user_id) AS DOUBLE) / COUNT(*) AS rate
FROM g LEFT JOIN b ON b.user_id = g.user_id AND b.month = CAST(g.cohort_month + to_months(g.k) AS DATE)
GROUP BY 1, 2"""

ACTIVATION_BEFORE_REGISTRATION_SQL = f"""WITH act AS ({_FIRST_ACT})
SELECT u.user_id, a.act AS activated_on, CAST(u.registered_at AS DATE) AS registered_on,
  CAST(date_diff('day', a.act, CAST(u.registered_at AS DATE)) AS INTEGER) AS days_early
FROM users u JOIN act a ON a.user_id = u.user_id
WHERE u.registered_at IS NOT NULL AND a.act < CAST(u.registered_at AS DATE)"""

SPLIT_TENDER_REPORT_SQL = """SELECT tx_id, COUNT(*) AS distinct_rows, COUNT(DISTINCT payment) AS payments,
  CAST(SUM(amount) AS BIGINT) AS amount_total
FROM (SELECT DISTINCT * FROM tx_headers WHERE tx_id IS NOT NULL) d
GROUP BY tx_id HAVING COUNT(*) >= 2"""

DEDUP_TX_HEADERS_SQL = "SELECT DISTINCT * FROM tx_headers"

CONTACT_IDENTITY_MAP_SQL = f"""SELECT contact_key, user_id, COUNT(*) AS links FROM (
  SELECT lower(contact_id) AS contact_key, {uid_text('user_id')} AS user_id FROM contacts WHERE contact_id IS NOT NULL) c
WHERE user_id IS NOT NULL GROUP BY 1, 2"""

DEVICE_IDENTITY_MAP_SQL = """SELECT device_id, user_id, COUNT(*) AS links,
  MAX(owners) AS owners
FROM devices d JOIN (
  SELECT device_id AS did, COUNT(DISTINCT user_id) AS owners FROM devices WHERE device_id IS NOT NULL GROUP BY 1) o
  ON o.did = d.device_id
GROUP BY device_id, user_id"""

MONTHLY_EMAIL_REACH_SQL = f"""WITH ev AS (
  SELECT 'sent' AS source, lower(subscriber_key) AS k, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM email_sent WHERE event_type = 'Sent' AND subscriber_key IS NOT NULL
  UNION ALL
  SELECT 'open', lower(subscriber_key), CAST(date_trunc('month', ts) AS DATE)
  FROM email_opens WHERE event_type = 'Open' AND subscriber_key IS NOT NULL),
cm AS (
  SELECT lower(contact_id) AS k, {uid_text('user_id')} AS user_id FROM contacts
  WHERE contact_id IS NOT NULL AND {uid_text('user_id')} IS NOT NULL),
ck AS (SELECT DISTINCT k FROM cm),
tot AS (
  SELECT month, COUNT(CASE WHEN source = 'sent' THEN 1 END) AS sends, COUNT(CASE WHEN source = 'open' THEN 1 END) AS opens,
    COUNT(CASE WHEN source = 'sent' AND k NOT IN (SELECT k FROM ck) THEN 1 END) AS unresolved_sends
  FROM ev GROUP BY month),
reach AS (
  SELECT ev.month, COUNT(DISTINCT CASE WHEN source = 'sent' THEN cm.user_id END) AS users_sent,
    COUNT(DISTINCT CASE WHEN source = 'open' THEN cm.user_id END) AS users_opened
  FROM ev JOIN cm ON cm.k = ev.k GROUP BY ev.month)
SELECT tot.month, tot.sends, tot.opens, tot.unresolved_sends,
  COALESCE(reach.users_sent, 0) AS users_sent, COALESCE(reach.users_opened, 0) AS users_opened
FROM tot LEFT JOIN reach ON reach.month = tot.month"""

POINTS_MOVEMENT_MONTHLY_SQL = f"""SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, movement, COUNT(*) AS rows,
  CAST(COALESCE(SUM(amount), 0) AS BIGINT) AS points, COUNT(DISTINCT {uid('user_key')}) AS users
FROM points_ledger WHERE tx_date IS NOT NULL GROUP BY 1, 2"""

NORMALIZED_USER_KEYS_SQL = f"""WITH k AS (
  SELECT user_key FROM app_activity WHERE user_key IS NOT NULL
  UNION SELECT user_key FROM tx_headers WHERE user_key IS NOT NULL
  UNION SELECT user_key FROM points_ledger WHERE user_key IS NOT NULL)
SELECT k.user_key, {uid('k.user_key')} AS user_id,
  CAST(CASE WHEN u.user_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS in_users
FROM k LEFT JOIN users u ON u.user_id = {uid('k.user_key')}"""


def _quality_part(table: str, first: str, bad: str | None) -> str:
    bad_sql = "CAST(NULL AS BIGINT)" if bad is None else f"COUNT(CASE WHEN {bad} THEN 1 END)"
    return f"""SELECT '{table}' AS table_name, COUNT(*) AS rows,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}) d) AS repeated_rows,
  COUNT(CASE WHEN {first} IS NULL THEN 1 END) AS null_first,
  {bad_sql} AS bad_keys
FROM {table}"""


_KEY_BAD = f"user_key IS NOT NULL AND {uid('user_key')} IS NULL"
SOURCE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _quality_part("users", "user_id", None),
        _quality_part("app_activity", "user_key", _KEY_BAD),
        _quality_part("tx_headers", "user_key", _KEY_BAD),
        _quality_part("points_ledger", "user_key", _KEY_BAD),
        _quality_part("contacts", "contact_id", f"user_id IS NOT NULL AND {uid_text('user_id')} IS NULL"),
        _quality_part("email_sent", "subscriber_key", None),
        _quality_part("email_opens", "subscriber_key", None),
        _quality_part("devices", "user_id", None),
        _quality_part("app_events", "device_id", None),
    ]
)

QUARANTINE_BAD_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, user_key, CASE WHEN user_key IS NULL THEN 'null' ELSE 'unparsable' END AS reason,
  COUNT(*) AS rows
FROM {t} WHERE user_key IS NULL OR {uid('user_key')} IS NULL GROUP BY 1, 2, 3"""
    for t in ("app_activity", "tx_headers", "points_ledger")
)

ACTIVATION_AFTER_FIRST_OPEN_SQL = f"""WITH o AS (
  SELECT lower(subscriber_key) AS k, MIN(CAST(ts AS DATE)) AS d FROM email_opens
  WHERE event_type = 'Open' AND subscriber_key IS NOT NULL GROUP BY 1),
m AS (
  SELECT lower(contact_id) AS k, {uid_text('user_id')} AS user_id FROM contacts
  WHERE contact_id IS NOT NULL AND {uid_text('user_id')} IS NOT NULL),
f AS (SELECT m.user_id, MIN(o.d) AS opened_on FROM o JOIN m ON m.k = o.k GROUP BY m.user_id),
act AS ({_FIRST_ACT})
SELECT CAST(date_trunc('month', f.opened_on) AS DATE) AS month, COUNT(*) AS users,
  COUNT(CASE WHEN date_diff('day', f.opened_on, a.act) BETWEEN 0 AND 7 THEN 1 END) AS activated,
  COUNT(CASE WHEN a.act < f.opened_on THEN 1 END) AS active_before,
  CASE WHEN COUNT(*) - COUNT(CASE WHEN a.act < f.opened_on THEN 1 END) > 0
       THEN COUNT(CASE WHEN date_diff('day', f.opened_on, a.act) BETWEEN 0 AND 7 THEN 1 END)
            / CAST(COUNT(*) - COUNT(CASE WHEN a.act < f.opened_on THEN 1 END) AS DOUBLE) END AS rate
FROM f LEFT JOIN act a ON a.user_id = f.user_id
GROUP BY 1"""

FUEL_TO_STORE_CONVERSION_SQL = f"""WITH f AS (
  SELECT {uid('user_key')} AS user_id,
    MIN(CASE WHEN business = 'FUEL' THEN tx_date END) AS first_fuel,
    MIN(CASE WHEN business <> 'FUEL' THEN tx_date END) AS first_store
  FROM tx_headers WHERE {IN_SCOPE} AND {uid('user_key')} IS NOT NULL
  GROUP BY 1)
SELECT CAST(date_trunc('month', first_fuel) AS DATE) AS month, COUNT(*) AS fuel_starters,
  COUNT(CASE WHEN first_store < first_fuel THEN 1 END) AS store_first,
  COUNT(CASE WHEN date_diff('day', first_fuel, first_store) BETWEEN 0 AND 90 THEN 1 END) AS converted,
  CASE WHEN COUNT(*) - COUNT(CASE WHEN first_store < first_fuel THEN 1 END) > 0
       THEN COUNT(CASE WHEN date_diff('day', first_fuel, first_store) BETWEEN 0 AND 90 THEN 1 END)
            / CAST(COUNT(*) - COUNT(CASE WHEN first_store < first_fuel THEN 1 END) AS DOUBLE) END AS rate
FROM f WHERE first_fuel IS NOT NULL GROUP BY 1"""

STATION_RETURN_RATE_SQL = f"""WITH v AS (
  SELECT DISTINCT {uid('user_key')} AS user_id, site, tx_date FROM tx_headers
  WHERE {IN_SCOPE} AND site IS NOT NULL AND {uid('user_key')} IS NOT NULL),
f AS (
  SELECT user_id, site, CAST(date_trunc('month', tx_date) AS DATE) AS month, MIN(tx_date) AS first_day
  FROM v GROUP BY 1, 2, 3)
SELECT f.month, f.site, COUNT(*) AS buyers,
  COUNT(CASE WHEN EXISTS (
    SELECT 1 FROM v WHERE v.user_id = f.user_id AND v.site = f.site
      AND v.tx_date > f.first_day AND v.tx_date <= f.first_day + INTERVAL 30 DAY) THEN 1 END) AS returned,
  COUNT(CASE WHEN EXISTS (
    SELECT 1 FROM v WHERE v.user_id = f.user_id AND v.site = f.site
      AND v.tx_date > f.first_day AND v.tx_date <= f.first_day + INTERVAL 30 DAY) THEN 1 END) / CAST(COUNT(*) AS DOUBLE) AS rate
FROM f GROUP BY 1, 2"""

ACTIVATION_BY_PLATFORM_SQL = f"""WITH p AS (
  SELECT user_id, MAX(CASE WHEN platform = 'android' THEN 1 ELSE 0 END) AS android,
    MAX(CASE WHEN platform = 'ios' THEN 1 ELSE 0 END) AS ios
  FROM devices GROUP BY user_id),
act AS ({_FIRST_ACT})
SELECT CASE WHEN p.android = 1 AND p.ios = 1 THEN 'both' WHEN p.android = 1 THEN 'android'
            WHEN p.ios = 1 THEN 'ios' ELSE 'none' END AS platform,
  COUNT(*) AS users, COUNT(a.user_id) AS activated, COUNT(a.user_id) / CAST(COUNT(*) AS DOUBLE) AS rate
FROM users u LEFT JOIN p ON p.user_id = u.user_id LEFT JOIN act a ON a.user_id = u.user_id
GROUP BY 1"""

POINTS_LIABILITY_AGING_SQL = f"""WITH r AS (
  SELECT {uid('user_key')} AS user_id, tx_date, amount FROM points_ledger),
d AS (
  SELECT user_id, tx_date,
    SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END) AS accrued,
    SUM(CASE WHEN amount < 0 THEN -amount ELSE 0 END) AS consumed
  FROM r WHERE user_id IS NOT NULL AND tx_date IS NOT NULL AND amount IS NOT NULL
  GROUP BY 1, 2),
u AS (SELECT user_id, SUM(consumed) AS used FROM d GROUP BY 1),
l AS (
  SELECT d.user_id, d.tx_date, d.accrued,
    SUM(d.accrued) OVER (PARTITION BY d.user_id ORDER BY d.tx_date ROWS UNBOUNDED PRECEDING) AS through, u.used
  FROM d JOIN u USING (user_id) WHERE d.accrued > 0)
SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month,
  CAST(SUM(accrued) AS BIGINT) AS accrued,
  CAST(SUM(LEAST(accrued, GREATEST(0, through - used))) AS BIGINT) AS outstanding,
  COUNT(CASE WHEN LEAST(accrued, GREATEST(0, through - used)) > 0 THEN 1 END) AS holders
FROM l GROUP BY 1"""

REGISTRATION_COHORT_SPEND_SQL = f"""WITH reg AS (
  SELECT user_id, CAST(registered_at AS DATE) AS reg, CAST(date_trunc('month', CAST(registered_at AS DATE)) AS DATE) AS cohort_month
  FROM users WHERE registered_at IS NOT NULL),
b AS (
  SELECT r.user_id, r.cohort_month, CAST(floor(date_diff('day', r.reg, t.tx_date) / 7) AS INTEGER) AS week, t.amount
  FROM (SELECT {uid('user_key')} AS user_id, tx_date, amount FROM {DEDUP_SCOPE} x) t
  JOIN reg r ON r.user_id = t.user_id),
k AS (SELECT * FROM b WHERE week BETWEEN 0 AND 12),
g AS (SELECT cohort_month, COUNT(*) AS users FROM reg GROUP BY 1),
w AS (SELECT g.cohort_month, g.users, CAST(x.week AS INTEGER) AS week FROM g, range(0, 13) x(week))
SELECT w.cohort_month, w.week, w.users,
  CAST(COALESCE((SELECT SUM(amount) FROM k WHERE k.cohort_month = w.cohort_month AND k.week <= w.week), 0) AS BIGINT) AS spend,
  CAST((SELECT COUNT(DISTINCT user_id) FROM k WHERE k.cohort_month = w.cohort_month AND k.week <= w.week) AS BIGINT) AS buyers
FROM w"""

COUPON_REDEMPTION_FUNNEL_SQL = f"""WITH v AS (
  SELECT DISTINCT d.user_id, CAST(date_trunc('month', e.event_date) AS DATE) AS month
  FROM app_events e JOIN devices d ON d.device_id = e.device_id
  WHERE {GATE.replace('event_name', 'e.event_name')} AND strpos(e.event_name, 'cup') > 0 AND e.event_date IS NOT NULL),
r AS (
  SELECT DISTINCT user_id, month FROM (
    SELECT {uid('user_key')} AS user_id, CAST(date_trunc('month', ts) AS DATE) AS month
    FROM app_activity WHERE product = 'CUPONES' AND ts IS NOT NULL) a
  WHERE user_id IS NOT NULL),
b AS (
  SELECT COALESCE(v.month, r.month) AS month, v.user_id AS viewer, r.user_id AS redeemer
  FROM v FULL OUTER JOIN r ON v.user_id = r.user_id AND v.month = r.month)
SELECT month, COUNT(viewer) AS viewers, COUNT(redeemer) AS redeemers,
  COUNT(CASE WHEN viewer IS NOT NULL AND redeemer IS NOT NULL THEN 1 END) AS viewers_redeemed,
  CASE WHEN COUNT(viewer) > 0 THEN COUNT(CASE WHEN viewer IS NOT NULL AND redeemer IS NOT NULL THEN 1 END) / CAST(COUNT(viewer) AS DOUBLE) END AS rate
FROM b GROUP BY month"""

SITE_PAYMENT_MIX_SQL = f"""WITH r AS (
  SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, site, {FOLD.format(c='payment')} AS tender, tx_id
  FROM tx_headers WHERE {IN_SCOPE} AND tx_id IS NOT NULL AND site IS NOT NULL),
m AS (SELECT month, site, COUNT(DISTINCT tx_id) AS n FROM r GROUP BY 1, 2)
SELECT r.month, r.site, r.tender, COUNT(DISTINCT r.tx_id) AS purchases,
  CAST(COUNT(DISTINCT r.tx_id) AS DOUBLE) / MAX(m.n) AS share
FROM r JOIN m ON m.month = r.month AND m.site = r.site GROUP BY r.month, r.site, r.tender"""

CAMPAIGN_OPEN_TO_PURCHASE_SQL = f"""WITH e AS (
  SELECT job_id, subscriber_key, ts, 'sent' AS kind FROM email_sent WHERE event_type = 'Sent'
  UNION ALL SELECT job_id, subscriber_key, ts, 'open' FROM email_opens WHERE event_type = 'Open'),
u AS (
  SELECT e.job_id, e.kind, e.ts, {uid_text('c.user_id')} AS user_id
  FROM e LEFT JOIN contacts c ON lower(c.contact_id) = lower(e.subscriber_key)),
t AS (
  SELECT row_number() OVER () AS n, {uid('user_key')} AS user_id, COALESCE(ts, CAST(tx_date AS TIMESTAMP)) AS at, amount
  FROM {DEDUP_SCOPE} d),
b AS (
  SELECT DISTINCT u.job_id, u.user_id, t.n, t.amount
  FROM u JOIN t ON t.user_id = u.user_id AND t.at BETWEEN u.ts AND u.ts + INTERVAL 72 HOUR
  WHERE u.kind = 'open')
SELECT job_id, recipients, openers, COALESCE(buyers, 0) AS buyers, CAST(COALESCE(spend, 0) AS BIGINT) AS spend
FROM (
  SELECT job_id, COUNT(DISTINCT CASE WHEN kind = 'sent' THEN user_id END) AS recipients,
    COUNT(DISTINCT CASE WHEN kind = 'open' THEN user_id END) AS openers
  FROM u GROUP BY 1) p
LEFT JOIN (SELECT job_id AS job, COUNT(DISTINCT user_id) AS buyers, SUM(amount) AS spend FROM b GROUP BY 1) q
  ON job IS NOT DISTINCT FROM job_id"""

ACTIVATION_ATTRIBUTION_SQL = f"""WITH act AS ({_FIRST_ACT}),
t AS (
  SELECT {uid_text('c.user_id')} AS user_id, CAST(o.ts AS DATE) AS day, 'email' AS channel
  FROM email_opens o JOIN contacts c ON lower(c.contact_id) = lower(o.subscriber_key) WHERE o.event_type = 'Open'
  UNION ALL
  SELECT d.user_id, e.event_date, k.channel FROM app_events e JOIN devices d USING (device_id)
  JOIN (VALUES ('catalog', 'cata'), ('coupon', 'cup'), ('promo', 'promo')) k(channel, marker) ON strpos(e.event_name, k.marker) > 0
  WHERE {GATE}),
h AS (SELECT DISTINCT a.user_id, t.channel FROM act a JOIN t ON t.user_id = a.user_id AND date_diff('day', t.day, a.act) BETWEEN 1 AND 30),
n AS (SELECT user_id, COUNT(*) AS n FROM h GROUP BY user_id)
SELECT CAST(date_trunc('month', a.act) AS DATE) AS month, COALESCE(h.channel, 'none') AS channel,
  COUNT(*) AS activations, SUM(1.0 / COALESCE(n.n, 1)) AS credit
FROM act a LEFT JOIN h USING (user_id) LEFT JOIN n USING (user_id) GROUP BY 1, 2"""

ACTIVATION_SURVIVAL_SQL = f"""WITH act AS ({_FIRST_ACT}),
f AS (
  SELECT CAST(date_trunc('month', u.registered_at) AS DATE) AS month, a.act <= DATE '2025-10-31' AS activated,
    date_diff('day', CAST(u.registered_at AS DATE), LEAST(COALESCE(a.act, DATE '2025-10-31'), DATE '2025-10-31')) AS days
  FROM users u LEFT JOIN act a USING (user_id)
  WHERE CAST(u.registered_at AS DATE) <= DATE '2025-10-31' AND (a.act IS NULL OR a.act >= CAST(u.registered_at AS DATE))),
d AS (SELECT DISTINCT month, days AS day FROM f WHERE activated UNION SELECT month, 0 FROM f),
r AS (
  SELECT d.month, d.day, COUNT(*) AS at_risk, COUNT(CASE WHEN f.activated AND f.days = d.day THEN 1 END) AS activated
  FROM d JOIN f ON f.month = d.month AND f.days >= d.day GROUP BY 1, 2)
SELECT month, CAST(day AS INTEGER) AS day, at_risk, activated,
  product(1 - CAST(activated AS DOUBLE) / at_risk) OVER (PARTITION BY month ORDER BY day) AS inactive_share
FROM r"""

_INACTIVE = f"""SELECT user_id FROM users WHERE CAST(registered_at AS DATE) < DATE '2024-11-01' AND user_id NOT IN (
    SELECT u FROM (
      SELECT {uid('user_key')} AS u FROM app_activity WHERE ts >= DATE '2024-11-01'
      UNION ALL SELECT {uid('user_key')} FROM tx_headers WHERE tx_date >= DATE '2024-11-01'
      UNION ALL SELECT {uid('user_key')} FROM points_ledger WHERE tx_date >= DATE '2024-11-01') a
    WHERE u IS NOT NULL)"""


def _erased(table: str, gone: str) -> str:
    return f"SELECT '{table}' AS table_name, COUNT(*) - COUNT(CASE WHEN {gone} THEN 1 END) AS kept, COUNT(CASE WHEN {gone} THEN 1 END) AS erased FROM {table}"


INACTIVE_USER_ERASURE_SQL = f"""WITH g AS ({_INACTIVE}),
c AS (
  SELECT lower(contact_id) AS k FROM contacts WHERE contact_id IS NOT NULL GROUP BY 1
  HAVING COUNT(*) = COUNT(CASE WHEN {uid_text('user_id')} IN (SELECT user_id FROM g) THEN 1 END)),
d AS (
  SELECT device_id AS k FROM devices WHERE device_id IS NOT NULL GROUP BY 1
  HAVING COUNT(*) = COUNT(CASE WHEN user_id IN (SELECT user_id FROM g) THEN 1 END))
""" + "\nUNION ALL ".join(
    [_erased(t, "user_id IN (SELECT user_id FROM g)") for t in ("users", "devices")]
    + [_erased(t, f"{uid('user_key')} IN (SELECT user_id FROM g)") for t in ("app_activity", "tx_headers", "points_ledger")]
    + [_erased("contacts", f"{uid_text('user_id')} IN (SELECT user_id FROM g)")]
    + [_erased(t, "lower(subscriber_key) IN (SELECT k FROM c)") for t in ("email_sent", "email_opens")]
    + [_erased("app_events", "device_id IN (SELECT k FROM d)")]
)
