"""Business reports over the purchase, activity, points, e-mail and app feeds.

Every report is an aggregation, so it partial-aggregates before its shuffle
and a hot key costs one pre-aggregated row per map task.  Windows only run
over already aggregated rows with a bounded partition (sites of a month,
days of a user); global ranks use ``global_rank``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorline.config import SkewParams, Vocabulary
from anchorline.functions import (
    canonical_payment,
    category,
    event_gate,
    in_scope,
    iso_weekday,
    month_start,
    user_id_from_key,
    wall_micros,
)
from anchorline.operators.activation import first_activation
from anchorline.operators.features import contact_identity_map
from anchorline.operators.ranking import rank_columns
from anchorline.operators.skew import split_hot_join
from anchorline.operators.transactions import key_day_gaps, scope_transactions
from anchorline.session import stash


def in_scope_rows(tx: DataFrame, vocab: Vocabulary, dedup: bool = True) -> DataFrame:
    """In-scope purchase rows of any date, exact copies once when ``dedup``.

    Adds ``user_id`` (NULL when the key does not parse) and ``category``.
    """
    rows = tx.where(in_scope(vocab))
    if dedup:
        rows = rows.distinct()
    return rows.withColumn("user_id", user_id_from_key(F.col("user_key"))).withColumn(
        "category", category(F.col("business"), vocab)
    )


def daily_business_summary(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Purchases, buyers and spend per day and category."""
    return in_scope_rows(tx, vocab).groupBy("tx_date", "category").agg(
        F.countDistinct("tx_id").alias("purchases"),
        F.countDistinct("user_id").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"),
    )


def monthly_active_buyers(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Active, new and returning buyers per calendar month."""
    months = (
        in_scope_rows(tx, vocab, dedup=False)
        .where(F.col("user_id").isNotNull())
        .select("user_id", month_start(F.col("tx_date")).alias("month"))
        .distinct()
    )
    first = months.groupBy("user_id").agg(F.min("month").alias("first_month"))
    out = months.join(first, "user_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new"),
    )
    return out.withColumn("returning", F.col("active") - F.col("new"))


def activation_funnel(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per registration month: activations within 30 and 90 days, early and never."""
    reg = users.where(F.col("registered_at").isNotNull()).select("user_id", F.to_date("registered_at").alias("reg"))
    act = first_activation(activity).withColumnRenamed("activated_on", "act")
    days = F.datediff(F.col("act"), F.col("reg"))
    return (
        reg.join(act, "user_id", "left")
        .groupBy(month_start(F.col("reg")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("registered"),
            F.count_if(days.between(0, 30)).alias("within_30"),
            F.count_if(days.between(0, 90)).alias("within_90"),
            F.count_if(F.col("act") < F.col("reg")).alias("early"),
            F.count_if(F.col("act").isNull()).alias("never"),
        )
    )


def activation_rate_by(matrix: DataFrame, *keys: str) -> DataFrame:
    """Users, activated users and activation rate per combination of ``keys``."""
    return (
        matrix.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("users"), F.sum("label").cast("bigint").alias("activated"))
        .withColumn("rate", F.col("activated") / F.col("users"))
    )


def top_sites_by_month(tx: DataFrame, vocab: Vocabulary, top: int = 10) -> DataFrame:
    """The ``top`` stations by in-scope spend in each month."""
    per_site = (
        in_scope_rows(tx, vocab)
        .where(F.col("site").isNotNull())
        .groupBy(month_start(F.col("tx_date")).alias("month"), "site")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"), F.countDistinct("tx_id").alias("purchases"))
    )
    # One partition per month holding at most the number of stations.
    w = Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("site"))
    return (
        per_site.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("month", "rank", "site", "spend", "purchases")
    )


def payment_mix_by_month(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Share of each month's purchases paid with each canonical tender."""
    rows = in_scope_rows(tx, vocab, dedup=False).where(F.col("tx_id").isNotNull())
    rows = rows.select(
        month_start(F.col("tx_date")).alias("month"), canonical_payment(F.col("payment"), vocab).alias("tender"), "tx_id"
    )
    per_tender = rows.groupBy("month", "tender").agg(F.countDistinct("tx_id").alias("purchases"))
    per_month = rows.groupBy("month").agg(F.countDistinct("tx_id").alias("_all"))
    return per_tender.join(per_month, "month").select(
        "month", "tender", "purchases", (F.col("purchases") / F.col("_all")).alias("share")
    )


def email_job_engagement(sent: DataFrame, opens: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Sends, opens, recipients, openers and open rate per send job."""
    s = (
        sent.where(F.col("event_type") == vocab.email_sent_type)
        .distinct()
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("sends"), F.countDistinct(F.lower("subscriber_key")).alias("recipients"))
    )
    o = (
        opens.where(F.col("event_type") == vocab.email_open_type)
        .distinct()
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("opens"), F.countDistinct(F.lower("subscriber_key")).alias("openers"))
    )
    j = s.join(o, "job_id", "full")
    zero = F.lit(0).cast("bigint")
    recipients = F.coalesce(F.col("recipients"), zero)
    return j.select(
        "job_id",
        F.coalesce(F.col("sends"), zero).alias("sends"),
        F.coalesce(F.col("opens"), zero).alias("opens"),
        recipients.alias("recipients"),
        F.coalesce(F.col("openers"), zero).alias("openers"),
        F.when(recipients > 0, F.coalesce(F.col("openers"), zero) / recipients).alias("open_rate"),
    )


def points_running_balance(ledger: DataFrame) -> DataFrame:
    """Net movement, running balance and movement count per user and day."""
    daily = (
        ledger.select(user_id_from_key(F.col("user_key")).alias("user_id"), "tx_date", "amount")
        .where(F.col("user_id").isNotNull() & F.col("tx_date").isNotNull())
        .groupBy("user_id", "tx_date")
        .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("net"), F.count(F.lit(1)).alias("movements"))
    )
    # Partitions hold one user's movement days, bounded by the calendar.
    w = Window.partitionBy("user_id").orderBy("tx_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("user_id", "tx_date", "net", F.sum("net").over(w).alias("balance"), "movements")


def event_gate_counts(events: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Volume of each event name and whether it passes the gate and counters."""
    name = F.col("event_name")

    def flag(c):
        return F.coalesce(c.cast("int"), F.lit(0))

    return events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("device_id").alias("devices")
    ).select(
        "event_name",
        "rows",
        "devices",
        flag(event_gate(name, vocab)).alias("gated"),
        flag(name.contains(vocab.catalog_marker)).alias("is_catalog"),
        flag(name.contains(vocab.coupon_marker)).alias("is_coupon"),
        flag(name.contains(vocab.promo_marker)).alias("is_promo"),
    )


def weekday_hour_profile(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """In-scope rows and purchases per ISO weekday and hour of the till time."""
    rows = in_scope_rows(tx, vocab).where(F.col("ts").isNotNull())
    return rows.groupBy(iso_weekday(F.to_date("ts")).alias("weekday"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("tx_id").alias("purchases")
    )


def purchase_gap_histogram(tx: DataFrame, vocab: Vocabulary, cap: int = 90) -> DataFrame:
    """Distribution of positive day gaps between a key's purchase rows.

    Only the first row of each purchase day can carry a positive gap, so the
    histogram is computed from distinct key days.
    """
    gaps = key_day_gaps(scope_transactions(tx, vocab)).where(
        F.col("user_key").isNotNull() & (F.col("day_gap") > 0)
    )
    return gaps.groupBy(F.least(F.col("day_gap"), F.lit(cap)).alias("gap_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("user_key").alias("keys")
    )


def lapsed_buyers(tx: DataFrame, vocab: Vocabulary, start: dt.date, end: dt.date) -> DataFrame:
    """Buyers with purchases in ``[start, end]`` and none after ``end``."""
    rows = in_scope_rows(tx, vocab).where(F.col("user_id").isNotNull())
    inside = F.col("tx_date").between(F.lit(start), F.lit(end))
    per_user = rows.groupBy("user_id").agg(
        F.max("tx_date").alias("last_purchase"),
        F.count_if(inside).alias("_rows_h1"),
        F.countDistinct(F.when(inside, F.col("tx_id"))).alias("purchases_h1"),
        F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0)).alias("spend_h1"),
    )
    return per_user.where((F.col("_rows_h1") > 0) & (F.col("last_purchase") <= F.lit(end))).drop("_rows_h1")


def rfm_segments(tx: DataFrame, vocab: Vocabulary, as_of: dt.date, months: int = 12) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 scores (5 is best)."""
    from anchorline.config import add_months

    rows = in_scope_rows(tx, vocab).where(
        F.col("user_id").isNotNull()
        & F.col("tx_date").between(F.lit(add_months(as_of, -months)), F.lit(as_of - dt.timedelta(days=1)))
    )
    per_user = rows.groupBy("user_id").agg(
        F.datediff(F.lit(as_of), F.max("tx_date")).alias("recency"),
        F.countDistinct("tx_id").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("monetary"),
    )
    # Read by three ranks and a count: materialized once (one row per buyer)
    # in the shared checkpoint folder.
    per_user = stash(per_user, "rfm")
    n = per_user.count()
    ranked = rank_columns(
        per_user, {"_rr": ("recency", True), "_rf": ("frequency", False), "_rm": ("monetary", False)}
    )

    def score(r: str) -> F.Column:
        return (F.floor(F.lit(5) * (F.col(r) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    return ranked.select(
        "user_id",
        "recency",
        "frequency",
        "monetary",
        score("_rr").alias("r_score"),
        score("_rf").alias("f_score"),
        score("_rm").alias("m_score"),
    )


def _delay_micros(later: F.Column, earlier: F.Column) -> F.Column:
    return wall_micros(later) - wall_micros(earlier)


def late_arrival_report(activity: DataFrame, tx: DataFrame) -> DataFrame:
    """Rows, late rows (loaded over a day after the event) and the worst delay per load day."""
    day = 86_400_000_000

    def report(df: DataFrame, name: str, event: F.Column) -> DataFrame:
        delay = _delay_micros(F.col("loaded_at"), event)
        return df.groupBy(F.lit(name).alias("table_name"), F.to_date("loaded_at").alias("load_day")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > day).alias("late_rows"),
            F.max(F.floor(delay / F.lit(day))).cast("bigint").alias("max_delay_days"),
        )

    ts_or_midnight = F.coalesce(F.col("ts"), F.col("tx_date").cast("timestamp_ntz"))
    return report(activity, "app_activity", F.col("ts")).unionByName(report(tx, "tx_headers", ts_or_midnight))


def key_skew_report(tables: dict[str, tuple[DataFrame, str]], top: int = 5) -> DataFrame:
    """The ``top`` most frequent keys of each table and their share of all rows."""
    parts = []
    for name, (df, key) in tables.items():
        counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        best = counts.orderBy(F.col("rows").desc(), F.col("key_value")).limit(top)
        w = Window.orderBy(F.col("rows").desc(), F.col("key_value"))
        # ``best`` has at most ``top`` rows, so this window is tiny.
        best = best.withColumn("rank", F.row_number().over(w)).withColumn("table_name", F.lit(name))
        total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("table_name", F.lit(name))
        parts.append(
            best.join(total, "table_name").select(
                "table_name", "rank", "key_value", "rows", (F.col("rows") / F.col("_total")).alias("share")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registration_retention(users: DataFrame, tx: DataFrame, vocab: Vocabulary, horizon: int = 6) -> DataFrame:
    """Share of each registration month's users buying k = 0..horizon months later."""
    cohort = users.where(F.col("registered_at").isNotNull()).select(
        "user_id", month_start(F.to_date("registered_at")).alias("cohort_month")
    )
    buys = (
        in_scope_rows(tx, vocab, dedup=False)
        .where(F.col("user_id").isNotNull())
        .select("user_id", month_start(F.col("tx_date")).alias("month"))
        .distinct()
        .withColumn("_bought", F.lit(1))
    )
    grid = cohort.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(horizon)))).withColumn(
        "month", F.add_months(F.col("cohort_month"), F.col("k"))
    )
    return (
        grid.join(buys, ["user_id", "month"], "left")
        .groupBy("cohort_month", "k")
        .agg(F.count(F.lit(1)).alias("registered"), F.count("_bought").alias("buyers"))
        .withColumn("rate", F.col("buyers") / F.col("registered"))
    )


def activation_before_registration(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Users whose first activity predates their registration date."""
    reg = users.where(F.col("registered_at").isNotNull()).select(
        "user_id", F.to_date("registered_at").alias("registered_on")
    )
    return (
        reg.join(first_activation(activity), "user_id")
        .where(F.col("activated_on") < F.col("registered_on"))
        .select("user_id", "activated_on", "registered_on", F.datediff("registered_on", "activated_on").alias("days_early"))
    )


def split_tender_report(tx: DataFrame) -> DataFrame:
    """Purchase ids that occur in several distinct rows."""
    return (
        tx.where(F.col("tx_id").isNotNull())
        .distinct()
        .groupBy("tx_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("payment").alias("payments"),
            F.sum("amount").alias("amount_total"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows: exact copies (NULLs equal) once, every other row kept."""
    return df.distinct()


def device_identity_map(devices: DataFrame, skew: SkewParams) -> DataFrame:
    """Device to user links with the number of users sharing each device."""
    links = (
        devices.where(F.col("device_id").isNotNull())
        .groupBy("device_id", "user_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    owners = links.groupBy("device_id").agg(F.count(F.lit(1)).alias("owners"))
    return split_hot_join(links, owners, "device_id", skew).select("device_id", "user_id", "links", "owners")


def monthly_email_reach(sent: DataFrame, opens: DataFrame, contacts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Sends, opens, unresolved sends and reached users per month."""

    def part(df: DataFrame, event_type: str, tag: str) -> DataFrame:
        return df.where((F.col("event_type") == event_type) & F.col("subscriber_key").isNotNull()).select(
            F.lit(tag).alias("source"),
            F.lower("subscriber_key").alias("contact_key"),
            month_start(F.to_date("ts")).alias("month"),
        )

    per_key = (
        part(sent, vocab.email_sent_type, "sent")
        .unionByName(part(opens, vocab.email_open_type, "open"))
        .groupBy("source", "contact_key", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bridge = contact_identity_map(contacts).select("contact_key", "user_id")
    totals = per_key.groupBy("month").agg(
        F.sum(F.when(F.col("source") == "sent", F.col("n")).otherwise(0)).alias("sends"),
        F.sum(F.when(F.col("source") == "open", F.col("n")).otherwise(0)).alias("opens"),
    )
    unresolved = (
        per_key.where(F.col("source") == "sent")
        .join(bridge.select("contact_key").distinct(), "contact_key", "left_anti")
        .groupBy("month")
        .agg(F.sum("n").alias("unresolved_sends"))
    )
    reach = per_key.join(bridge, "contact_key").groupBy("month").agg(
        F.countDistinct(F.when(F.col("source") == "sent", F.col("user_id"))).alias("users_sent"),
        F.countDistinct(F.when(F.col("source") == "open", F.col("user_id"))).alias("users_opened"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        totals.join(unresolved, "month", "left")
        .join(reach, "month", "left")
        .select(
            "month",
            "sends",
            "opens",
            F.coalesce(F.col("unresolved_sends"), zero).alias("unresolved_sends"),
            F.coalesce(F.col("users_sent"), zero).alias("users_sent"),
            F.coalesce(F.col("users_opened"), zero).alias("users_opened"),
        )
    )


def points_movement_monthly(ledger: DataFrame) -> DataFrame:
    """Rows, points and distinct users per month and movement type."""
    return (
        ledger.where(F.col("tx_date").isNotNull())
        .groupBy(month_start(F.col("tx_date")).alias("month"), "movement")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("points"),
            F.countDistinct(user_id_from_key(F.col("user_key"))).alias("users"),
        )
    )


# ---------------------------------------------------------------- sketches


def distinct_sketch(col: str, lg_k: int) -> F.Column:
    """Mergeable HLL sketch of the distinct values of ``col``.

    The sketch keeps exact hashed values while the group is small and moves
    to ``2**lg_k`` registers (relative error about ``1.04 / 2**(lg_k/2)``) as
    it grows, so small groups are counted exactly and large ones cheaply.
    Sketches of separate days can be stored and merged with
    ``hll_union_agg`` for a daily refresh.
    """
    return F.hll_sketch_agg(col, lg_k)


def approx_buyers_by_site_month(tx: DataFrame, vocab: Vocabulary, lg_k: int = 14) -> DataFrame:
    """Rows and sketch estimate of distinct buyers per month and station."""
    rows = in_scope_rows(tx, vocab, dedup=False).where(F.col("site").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy(month_start(F.col("tx_date")).alias("month"), "site").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(distinct_sketch("user_id", lg_k)).cast("double").alias("buyers_est"),
    )


def approx_ticket_quantiles(tx: DataFrame, vocab: Vocabulary, accuracy: int = 10_000) -> DataFrame:
    """Rows and approximate p50, p90, p99 purchase amount per category."""
    rows = in_scope_rows(tx, vocab).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "category",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_daily_active_devices(events: DataFrame, lg_k: int = 16) -> DataFrame:
    """Rows and sketch estimate of distinct devices per event day."""
    return events.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(distinct_sketch("device_id", lg_k)).cast("double").alias("devices_est"),
    )


def activation_after_first_open(
    sent: DataFrame, opens: DataFrame, contacts: DataFrame, activity: DataFrame, vocab: Vocabulary, days: int = 7
) -> DataFrame:
    """Per month of a user's first e-mail open: users, and how many activate within ``days`` after it.

    Opens are resolved to users through the contact bridge; the first open is
    reduced per subscriber key before the bridge join, so a heavily mailed
    key adds one row.  ``active_before`` counts users whose first activation
    precedes the open day; ``rate`` is ``activated`` over the users not yet
    active (NULL when there are none).
    """
    log = email_event_log_opens(opens, vocab)
    first_by_key = log.groupBy("subscriber_key").agg(F.min("event_day").alias("opened_on"))
    bridge = contact_identity_map(contacts).select(F.col("contact_key").alias("subscriber_key"), "user_id")
    first = first_by_key.join(bridge, "subscriber_key").groupBy("user_id").agg(F.min("opened_on").alias("opened_on"))
    act = first_activation(activity)
    joined = first.join(act, "user_id", "left")
    lag = F.datediff(F.col("activated_on"), F.col("opened_on"))
    out = joined.groupBy(month_start(F.col("opened_on")).alias("month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(lag.between(0, days)).alias("activated"),
        F.count_if(lag < 0).alias("active_before"),
    )
    return out.withColumn(
        "rate", F.try_divide(F.col("activated"), (F.col("users") - F.col("active_before")).cast("double"))
    )


def email_event_log_opens(opens: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Open events with a key, as ``(subscriber_key, event_day)`` with the key lower-cased."""
    return opens.where((F.col("event_type") == vocab.email_open_type) & F.col("subscriber_key").isNotNull()).select(
        F.lower("subscriber_key").alias("subscriber_key"), F.to_date("ts").alias("event_day")
    )


def fuel_to_store_conversion(tx: DataFrame, vocab: Vocabulary, days: int = 90) -> DataFrame:
    """Per month of a buyer's first fuel purchase: how many make a first store purchase within ``days``.

    In-scope purchases of any date with a resolvable user.  ``store_first``
    counts buyers whose first store purchase precedes their first fuel
    purchase; ``rate`` is ``converted`` over the others (NULL when none).
    One aggregation per buyer (partial-aggregated) and one per month.
    """
    rows = in_scope_rows(tx, vocab, dedup=False).where(F.col("user_id").isNotNull())
    fuel = F.col("category") == F.lit(vocab.fuel_label)
    firsts = rows.groupBy("user_id").agg(
        F.min(F.when(fuel, F.col("tx_date"))).alias("first_fuel"),
        F.min(F.when(~fuel, F.col("tx_date"))).alias("first_store"),
    ).where(F.col("first_fuel").isNotNull())
    lag = F.datediff(F.col("first_store"), F.col("first_fuel"))
    out = firsts.groupBy(month_start(F.col("first_fuel")).alias("month")).agg(
        F.count(F.lit(1)).alias("fuel_starters"),
        F.count_if(lag < 0).alias("store_first"),
        F.count_if(lag.between(0, days)).alias("converted"),
    )
    return out.withColumn(
        "rate", F.try_divide(F.col("converted"), (F.col("fuel_starters") - F.col("store_first")).cast("double"))
    )


def station_return_rate(tx: DataFrame, vocab: Vocabulary, days: int = 30) -> DataFrame:
    """Per month and station: buyers, and how many buy there again within ``days`` of their first visit that month.

    In-scope purchases with a station and a resolvable user.  Each
    (user, station) keeps its distinct purchase days in one array (at most
    one entry per calendar day, so a fleet account stays small); a buyer of
    a month returns when any later day of the same station falls within
    ``days`` after the buyer's first day there in that month.
    """
    rows = in_scope_rows(tx, vocab, dedup=False).where(F.col("site").isNotNull() & F.col("user_id").isNotNull())
    visits = rows.groupBy("user_id", "site").agg(F.array_sort(F.collect_set("tx_date")).alias("_days"))
    firsts = visits.select(
        "user_id", "site", "_days", F.explode(
            F.array_distinct(F.transform("_days", lambda d: F.trunc(d, "month")))
        ).alias("month")
    ).withColumn(
        "_first", F.array_min(F.filter("_days", lambda d: F.trunc(d, "month") == F.col("month")))
    )
    returned = F.exists(
        "_days", lambda d: (d > F.col("_first")) & (d <= F.date_add(F.col("_first"), days))
    )
    out = firsts.groupBy("month", "site").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(returned).alias("returned")
    )
    return out.withColumn("rate", F.col("returned") / F.col("buyers"))


def activation_by_platform(users: DataFrame, devices: DataFrame, activity: DataFrame) -> DataFrame:
    """Registered users and app activations by the platforms of their devices.

    Every user of ``users`` falls in one group: ``android``, ``ios``, ``both``
    or ``none`` (no device row).  ``activated`` counts users with any app
    activity; ``rate`` is ``activated / users``.
    """
    platforms = devices.groupBy("user_id").agg(
        F.max((F.col("platform") == "android").cast("int")).alias("_android"),
        F.max((F.col("platform") == "ios").cast("int")).alias("_ios"),
    )
    android = F.coalesce(F.col("_android"), F.lit(0)) == 1
    ios = F.coalesce(F.col("_ios"), F.lit(0)) == 1
    group = (
        F.when(android & ios, F.lit("both"))
        .when(android, F.lit("android"))
        .when(ios, F.lit("ios"))
        .otherwise(F.lit("none"))
    )
    active = first_activation(activity).select("user_id", F.lit(1).alias("_active"))
    out = (
        users.select("user_id")
        .join(platforms, "user_id", "left")
        .join(active, "user_id", "left")
        .groupBy(group.alias("platform"))
        .agg(F.count(F.lit(1)).alias("users"), F.count("_active").alias("activated"))
    )
    return out.withColumn("rate", F.col("activated") / F.col("users"))


def points_liability_aging(ledger: DataFrame) -> DataFrame:
    """Outstanding points per accrual month, consumption applied to the oldest accruals first.

    Ledger rows with a resolvable user, a date and an amount.  Positive
    movements are accruals; negative ones (redemptions, expiries, negative
    adjustments) consume the user's oldest accrued points first, whatever
    their date.  Movements are first summed per user and day, so the running
    sum per user runs over at most one row per calendar day.
    """
    rows = ledger.select(
        user_id_from_key(F.col("user_key")).alias("user_id"), "tx_date", "amount"
    ).where(F.col("user_id").isNotNull() & F.col("tx_date").isNotNull() & F.col("amount").isNotNull())
    daily = rows.groupBy("user_id", "tx_date").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(0)).alias("accrued"),
        F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(0)).alias("consumed"),
    )
    consumed = daily.groupBy("user_id").agg(F.sum("consumed").alias("_used"))
    lots = daily.where(F.col("accrued") > 0).join(consumed, "user_id")
    running = F.sum("accrued").over(
        Window.partitionBy("user_id").orderBy("tx_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    left = F.least(F.col("accrued"), F.greatest(F.lit(0), F.col("_through") - F.col("_used")))
    outstanding = lots.withColumn("_through", running).withColumn("outstanding", left)
    return outstanding.groupBy(month_start(F.col("tx_date")).alias("month")).agg(
        F.sum("accrued").alias("accrued"),
        F.sum("outstanding").alias("outstanding"),
        F.count_if(F.col("outstanding") > 0).alias("holders"),
    )


def registration_cohort_spend(users: DataFrame, tx: DataFrame, vocab: Vocabulary, weeks: int = 13) -> DataFrame:
    """Cumulative in-scope spend and buyers of each registration month by week since registration.

    Week ``w`` covers days 0 .. 7(w+1)-1 after the user's registration day;
    exact repeated purchase rows count once.  Every (cohort month, week) of
    ``0 .. weeks-1`` is present, zero when nobody bought.  Purchases are summed
    per user and day before they meet the registrations.
    """
    reg = users.where(F.col("registered_at").isNotNull()).select(
        "user_id", F.to_date("registered_at").alias("reg")
    )
    rows = in_scope_rows(tx, vocab).where(F.col("user_id").isNotNull())
    daily = rows.groupBy("user_id", "tx_date").agg(F.sum("amount").alias("amount"))
    week = F.floor(F.datediff(F.col("tx_date"), F.col("reg")) / 7).cast("int")
    bought = (
        daily.join(reg, "user_id")
        .withColumn("week", week)
        .where(F.col("week").between(0, weeks - 1))
        .groupBy("user_id", "week")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("spend"))
    )
    cohorts = reg.select("user_id", month_start(F.col("reg")).alias("cohort_month"))
    per_user = bought.join(cohorts, "user_id")
    spend = per_user.groupBy("cohort_month", "week").agg(F.sum("spend").alias("spend"))
    firsts = per_user.groupBy("user_id", "cohort_month").agg(F.min("week").alias("week"))
    new = firsts.groupBy("cohort_month", "week").agg(F.count(F.lit(1)).alias("new_buyers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("users"))
    grid = sizes.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    # One partition per cohort month holding ``weeks`` rows.
    upto = Window.partitionBy("cohort_month").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(spend, ["cohort_month", "week"], "left")
        .join(new, ["cohort_month", "week"], "left")
        .select(
            "cohort_month",
            "week",
            "users",
            F.sum(F.coalesce(F.col("spend"), F.lit(0))).over(upto).cast("bigint").alias("spend"),
            F.sum(F.coalesce(F.col("new_buyers"), F.lit(0))).over(upto).cast("bigint").alias("buyers"),
        )
    )


def coupon_redemption_funnel(
    events: DataFrame, devices: DataFrame, activity: DataFrame, vocab: Vocabulary, skew: SkewParams
) -> DataFrame:
    """Per month: users who viewed coupon screens, users who used the coupon product, and the overlap.

    Viewers come from gated app events whose name marks a coupon view,
    credited to every owner of the device; redeemers are users with app
    activity on the coupon product in the month.  Events are reduced to
    distinct (device, month) before the device join.
    """
    name = F.col("event_name")
    views = (
        events.where(event_gate(name, vocab) & name.contains(vocab.coupon_marker) & F.col("event_date").isNotNull())
        .select("device_id", month_start(F.col("event_date")).alias("month"))
        .distinct()
    )
    owners = devices.where(F.col("device_id").isNotNull()).select("device_id", "user_id").distinct()
    viewers = split_hot_join(owners, views.groupBy("device_id").agg(F.collect_set("month").alias("_m")), "device_id", skew)
    viewers = viewers.select("user_id", F.explode("_m").alias("month")).distinct().withColumn("_viewed", F.lit(1))
    redeemers = (
        activity.where((F.col("product") == "CUPONES") & F.col("ts").isNotNull())
        .select(user_id_from_key(F.col("user_key")).alias("user_id"), month_start(F.to_date("ts")).alias("month"))
        .where(F.col("user_id").isNotNull())
        .distinct()
        .withColumn("_redeemed", F.lit(1))
    )
    both = viewers.join(redeemers, ["user_id", "month"], "full")
    out = both.groupBy("month").agg(
        F.count("_viewed").alias("viewers"),
        F.count("_redeemed").alias("redeemers"),
        F.count_if(F.col("_viewed").isNotNull() & F.col("_redeemed").isNotNull()).alias("viewers_redeemed"),
    )
    return out.withColumn("rate", F.try_divide(F.col("viewers_redeemed"), F.col("viewers").cast("double")))


def site_payment_mix(tx: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Share of each station's monthly in-scope purchases by canonical tender.

    In-scope rows with a station and a purchase id; a split tender counts
    under each of its tenders, so shares may sum above 1.
    """
    rows = in_scope_rows(tx, vocab, dedup=False).where(F.col("tx_id").isNotNull() & F.col("site").isNotNull())
    rows = rows.select(
        month_start(F.col("tx_date")).alias("month"),
        "site",
        canonical_payment(F.col("payment"), vocab).alias("tender"),
        "tx_id",
    )
    per_tender = rows.groupBy("month", "site", "tender").agg(F.countDistinct("tx_id").alias("purchases"))
    per_site = rows.groupBy("month", "site").agg(F.countDistinct("tx_id").alias("_all"))
    return per_tender.join(per_site, ["month", "site"]).select(
        "month", "site", "tender", "purchases", (F.col("purchases") / F.col("_all")).alias("share")
    )


def campaign_open_to_purchase(
    sent: DataFrame, opens: DataFrame, contacts: DataFrame, tx: DataFrame, vocab: Vocabulary, days: int = 3
) -> DataFrame:
    """Per marketing send job: its recipients, its openers, those who buy within ``days`` of an open, and their spend.

    Every job with a send or an open has a row, also when no key resolves
    through the contact bridge.  A purchase counts from the moment of an open
    to ``days`` times 24 hours later, both inclusive, once per job however
    many opens precede it; without a time it counts as made at midnight.
    Exact repeated purchase rows count once.

    Opens meet purchases on equal users and days before times are compared.
    Of a day's opens the first and the last decide: the first for purchases of
    the same day, the last for those at the far end.
    """

    def reached(events: DataFrame, event_type: str) -> DataFrame:
        return events.where(F.col("event_type") == event_type).select(
            "job_id", F.lower("subscriber_key").alias("contact_key"), "ts"
        )

    users = contact_identity_map(contacts).select("contact_key", "user_id")
    opened = reached(opens, vocab.email_open_type)
    no, yes, nothing = F.lit(False), F.lit(True), F.lit(0).cast("bigint")
    members = (
        reached(sent, vocab.email_sent_type)
        .select("job_id", "contact_key", yes.alias("sent"), no.alias("opened"))
        .unionByName(opened.select("job_id", "contact_key", no.alias("sent"), yes.alias("opened")))
        .distinct()
        .join(users, "contact_key", "left")
        .select("job_id", "user_id", "sent", "opened", no.alias("bought"), nothing.alias("spend"))
    )
    windows = (
        opened.groupBy("job_id", "contact_key", F.to_date("ts").alias("open_day"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .join(users, "contact_key")
        .select("job_id", "user_id", "first", "last", F.explode(F.sequence("open_day", F.date_add("open_day", days))).alias("day"))
    )
    purchases = (
        in_scope_rows(tx, vocab)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.coalesce("ts", F.col("tx_date").cast("timestamp_ntz")).alias("time"))
        .agg(F.coalesce(F.sum("amount"), nothing).alias("spend"))
        .withColumn("day", F.to_date("time"))
    )
    bought = (
        windows.join(purchases, ["user_id", "day"])
        .where(F.col("time").between(F.col("first"), F.col("last") + F.make_dt_interval(F.lit(days))))
        .select("job_id", "user_id", "time", "spend")
        .distinct()
        .select("job_id", "user_id", no.alias("sent"), no.alias("opened"), yes.alias("bought"), "spend")
    )
    per_user = members.unionByName(bought).groupBy("job_id", "user_id").agg(
        *[F.max(c).alias(c) for c in ("sent", "opened", "bought")], F.sum("spend").alias("spend")
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("job_id").agg(
        F.count_if(known & F.col("sent")).alias("recipients"),
        F.count_if(known & F.col("opened")).alias("openers"),
        F.count_if("bought").alias("buyers"),
        F.sum("spend").alias("spend"),
    )
