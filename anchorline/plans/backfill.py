"""Stacked feature matrices over several cutoffs or as-of dates.

All dates are computed together, from a cohort that carries its date.  Each
date is one partition of one table; a refresh replaces only the partitions of
its dates, and a resumed run computes only those not stored yet.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorline.config import DEFAULT, FeatureWindow, Settings, add_months
from anchorline.plans import features as plans
from anchorline.plans.tables import stored_partitions, write_table
from anchorline.session import stash
from anchorline.sources import Sources

TRAINING_CUTOFFS = tuple(add_months(dt.date(2025, 1, 1), k) for k in range(6))
SCORING_AS_OF = (dt.date(2025, 6, 30), dt.date(2025, 7, 31), dt.date(2025, 8, 31), dt.date(2025, 9, 30))


def training_set_backfill(src: Sources, cutoffs=TRAINING_CUTOFFS, settings: Settings = DEFAULT) -> DataFrame:
    """Training matrices with these cutoffs, the cutoff in the first column."""
    p, last = settings.training, max(cutoffs)
    cohorts = [plans.training_cohort(src, settings, c).withColumn("cutoff", F.lit(c)) for c in cutoffs]
    window = FeatureWindow(p.history_start, last - dt.timedelta(days=1), email_before=last, fact_before=last)
    cohort = reduce(DataFrame.unionByName, cohorts).withColumn("since", F.lit(p.history_start))
    return plans.stacked_matrix(src, cohort, window, settings, p.min_tx).select("cutoff", *plans.TRAINING_COLUMNS)


def scoring_set_backfill(src: Sources, dates=SCORING_AS_OF, settings: Settings = DEFAULT) -> DataFrame:
    """Scoring matrices at these as-of dates, the date in the first column."""
    p, last = settings.scoring, max(dates)
    starts = {d: add_months(d, -p.lookback_months) for d in dates}
    cohorts = [
        plans.scoring_cohort(src, settings, d).withColumns({"as_of": F.lit(d), "since": F.lit(starts[d])}) for d in dates
    ]
    window = FeatureWindow(min(starts.values()), last, email_before=last, fact_before=last)
    matrix = plans.stacked_matrix(src, reduce(DataFrame.unionByName, cohorts), window, settings, p.min_tx)
    return matrix.select("as_of", *plans.SCORING_COLUMNS)


def refresh(
    src: Sources,
    path: str,
    column: str,
    dates,
    build,
    only_missing: bool = True,
    settings: Settings = DEFAULT,
) -> list[dt.date]:
    """Writes one partition per date under ``path``; returns the dates written.

    ``build`` computes all of them in one pass.  With ``only_missing`` the
    dates already stored are skipped.  Each write replaces only its own
    partition, also when the date has no rows any more.
    """
    done = stored_partitions(src.users.sparkSession, path, column) if only_missing else set()
    wanted = [day for day in dates if day not in done]
    if wanted:
        rows = stash(build(src, wanted, settings), "backfill")
        for day in wanted:
            write_table(rows.where(F.col(column) == F.lit(day)).drop(column), f"{path}/{column}={day.isoformat()}")
    return wanted
