"""Forecast of what each active buyer will spend in the coming three months."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorline.config import Vocabulary, add_months
from anchorline.functions import in_scope, user_id_from_key

QUARTERS = 4


@dataclass(frozen=True)
class ValueParams:
    """``last_day`` ends the history; buyers of the twelve months up to it are forecast.

    ``blends`` are the shares that the last quarter's spend may have in a
    forecast, next to the mean quarter of the year; ``levels`` are the factors
    that may be put on the whole.
    """

    last_day: dt.date = dt.date(2025, 7, 31)
    blends: tuple[float, ...] = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
    levels: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1, 1.2)


def _quarter(tx_date: Column, start: dt.date) -> Column:
    """Quarters from ``start`` (the first day after the history) to the date; negative before it."""
    starts = [add_months(start, 3 * k) for k in range(-QUARTERS - 1, 2)]
    cases = [F.when((tx_date >= F.lit(a)) & (tx_date < F.lit(b)), F.lit(k)) for k, (a, b) in enumerate(zip(starts, starts[1:]), -QUARTERS - 1)]
    return F.coalesce(*cases)


def _expected(spend: list[Column], blend: Column | float, level: Column | float) -> Column:
    """Forecast from the spend of four quarters, the newest last; never negative."""
    mean = sum(spend[1:], spend[0]) / len(spend)
    return F.greatest(F.lit(0.0), (spend[-1] * blend + mean * (1 - blend)) * level)


def buyer_value_forecast(tx: DataFrame, vocab: Vocabulary, params: ValueParams = ValueParams()) -> DataFrame:
    """``(user_id, forecast, actual)`` for every buyer of the twelve months up to ``last_day``.

    The forecast mixes the spend of the last quarter with the mean quarter of
    the year.  How much of each, and at which level, is learnt one quarter
    earlier, apart for buyers active in one, two, three or four quarters: the
    mix with the smallest total absolute error wins.  Exact copies of a
    purchase row count once.
    """
    start = params.last_day + dt.timedelta(days=1)
    rows = tx.where(in_scope(vocab)).withColumn("_quarter", _quarter(F.col("tx_date"), start)).where("_quarter is not null")
    rows = rows.distinct().withColumn("user_id", user_id_from_key(F.col("user_key"))).where("user_id is not null")
    quarters = range(-QUARTERS - 1, 1)

    def spent(k: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_quarter") == k, F.col("amount"))), F.lit(0))

    def bought(k: int) -> Column:
        return F.max((F.col("_quarter") == k).cast("int"))

    buyers = rows.groupBy("user_id").agg(F.array(*[spent(k) for k in quarters]).alias("spend"), F.array(*[bought(k) for k in quarters]).alias("active"))
    spend = [F.get("spend", F.lit(i)) for i in range(len(quarters))]
    active = [F.get("active", F.lit(i)) for i in range(len(quarters))]

    # One quarter earlier, the last quarter of the history is the outcome.
    mixes = [(b, v) for b in params.blends for v in params.levels]
    errors = [F.sum(F.abs(_expected(spend[:QUARTERS], b, v) - spend[QUARTERS])) for b, v in mixes]
    options = F.array(*[F.struct(F.round(e, 3).alias("error"), F.lit(b).alias("blend"), F.lit(v).alias("level")) for e, (b, v) in zip(errors, mixes)])
    past = buyers.withColumn("quarters", sum(active[1:QUARTERS], active[0])).where("quarters > 0")
    # One row for each number of active quarters, so at most four.
    learnt = past.groupBy("quarters").agg(F.array_min(options).alias("mix"))

    now = buyers.withColumn("quarters", sum(active[2 : QUARTERS + 1], active[1])).where("quarters > 0")
    blend, level = F.coalesce("mix.blend", F.lit(1.0)), F.coalesce("mix.level", F.lit(1.0))
    return now.join(F.broadcast(learnt), "quarters", "left").select(
        "user_id", _expected(spend[1 : QUARTERS + 1], blend, level).alias("forecast"), spend[-1].alias("actual")
    )
