"""Forecast of the daily purchases of every station."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import Vocabulary
from anchorline.functions import in_scope


@dataclass(frozen=True)
class DemandParams:
    """``last_day`` ends the history; the ``horizon`` days after it are forecast.

    A purchase loses half its weight every ``half_life`` days.  ``prior`` is
    the weight, in purchases, of the weekday profile of all stations in that of
    a single one, so that small stations do not follow chance.
    """

    last_day: dt.date = dt.date(2025, 9, 30)
    horizon: int = 7
    history_days: int = 364
    half_life: float = 42.0
    prior: float = 60.0


def site_demand_forecast(tx: DataFrame, vocab: Vocabulary, params: DemandParams = DemandParams()) -> DataFrame:
    """``(site, day, forecast, actual)`` for every station with a purchase up to ``last_day`` and every day after it.

    The forecast is the station's recent level, with days without purchases
    counting as zero, times its weekday profile.  A station is followed from
    its first purchase on.  Every station is fitted by the same aggregation,
    so its cost is that of counting the purchases.
    """
    last = F.lit(params.last_day)
    rows = tx.where(in_scope(vocab) & F.col("site").isNotNull())
    daily = rows.groupBy("site", F.col("tx_date").alias("day")).agg(F.count_distinct("tx_id").alias("purchases"))
    past = daily.where(F.col("day") <= last)
    age = F.datediff(last, F.col("day"))
    decay = 0.5 ** (1 / params.half_life)
    weight = F.when(age < params.history_days, F.pow(F.lit(decay), age)).otherwise(0.0)
    weekdays = [F.sum(F.when(F.weekday("day") == d, F.col("purchases") * weight).otherwise(0.0)) for d in range(7)]
    sites = past.groupBy("site").agg(F.max(age).alias("oldest"), F.array(*weekdays).alias("weekdays"))
    # The profile of all stations is a single row.
    profile = past.agg(F.array(*weekdays).alias("all_weekdays"))

    def total(values: str) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    days = F.least(F.col("oldest") + 1, F.lit(params.history_days))
    level = total("weekdays") / ((1 - F.pow(F.lit(decay), days)) / (1 - decay))
    ahead = F.sequence(F.date_add(last, 1), F.date_add(last, params.horizon))
    slot = F.weekday("day")
    common = F.when(total("all_weekdays") > 0, F.get("all_weekdays", slot) / total("all_weekdays")).otherwise(1 / 7)
    own = (F.get("weekdays", slot) + params.prior * common) / (total("weekdays") + params.prior)
    expected = sites.crossJoin(F.broadcast(profile)).withColumn("day", F.explode(ahead))
    forecast = expected.select("site", "day", (level * 7 * own).alias("forecast"))
    future = daily.where(F.col("day").between(F.date_add(last, 1), F.date_add(last, params.horizon)))
    return forecast.join(future, ["site", "day"], "left").select(
        "site", "day", "forecast", F.coalesce("purchases", F.lit(0)).cast("bigint").alias("actual")
    )
