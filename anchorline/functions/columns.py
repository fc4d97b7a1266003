"""Scalar column rules of the feature definitions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from anchorline.config import Vocabulary


def in_scope(vocab: Vocabulary) -> Column:
    """Purchase made by a person through a personal channel at fuel or store."""
    return (
        F.col("business").isin(*vocab.businesses)
        & F.col("channel").isin(*vocab.channels)
        & (F.col("authorizer") == F.lit(vocab.authorizer))
    )


def category(business: Column, vocab: Vocabulary) -> Column:
    """``fuel`` for a fuel business code, ``store`` for every other code."""
    return F.when(business.isin(*vocab.fuel_businesses), F.lit(vocab.fuel_label)).otherwise(
        F.lit(vocab.store_label)
    )


def canonical_payment(payment: Column, vocab: Vocabulary) -> Column:
    """Folds raw tender spellings to canonical names; others pass unchanged."""
    expr = None
    for canonical, spellings in vocab.payment_synonyms:
        cond = payment.isin(*spellings)
        expr = F.when(cond, F.lit(canonical)) if expr is None else expr.when(cond, F.lit(canonical))
    return payment if expr is None else expr.otherwise(payment)


def event_gate(name: Column, vocab: Vocabulary) -> Column:
    """App event names counted as content views (case-sensitive LIKE)."""
    return reduce(lambda a, b: a | b, [name.like(p) for p in vocab.event_gate])


def iso_weekday(day: Column) -> Column:
    """ISO weekday, Monday = 1 to Sunday = 7."""
    return F.weekday(day) + 1


def is_peak_hour(ts: Column, vocab: Vocabulary) -> Column:
    """Till hour inside a peak range; a missing till time counts as hour 0."""
    hour = F.coalesce(F.hour(ts), F.lit(0))
    return reduce(lambda a, b: a | b, [hour.between(lo, hi) for lo, hi in vocab.peak_hours])


def month_start(day: Column) -> Column:
    """First day of the calendar month of ``day``."""
    return F.trunc(day, "month")


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    Computed on the exact ratio of two integers in integer arithmetic, so the
    result does not depend on binary floating point; NULL when ``den`` is 0
    or NULL.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * (2 * scale) + d, d * 2)
    rounded = F.signum(n) * q / F.lit(scale)
    return F.when(d > 0, rounded.cast("double"))


_MICROS_PER_DAY = 86_400_000_000


def wall_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock of a zone-less timestamp.

    Built from the date and clock fields, so no session time zone (and no
    daylight-saving jump) enters the arithmetic.
    """
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return F.unix_date(F.to_date(ts)).cast("bigint") * _MICROS_PER_DAY + seconds.cast("bigint") * 1_000_000 + fraction


def wall_timestamp(micros: Column) -> Column:
    """Inverse of ``wall_micros``: the zone-less timestamp of a wall-clock microsecond count."""
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    rest = micros - days.cast("bigint") * _MICROS_PER_DAY
    day = F.date_from_unix_date(days)
    hour = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minute = F.floor((rest % 3_600_000_000) / F.lit(60_000_000)).cast("int")
    second = ((rest % 60_000_000).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)
