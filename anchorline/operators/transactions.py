"""In-scope purchases, purchase gaps and the point-in-time join to a cohort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorline.config import SkewParams, Vocabulary
from anchorline.functions import category, in_scope, user_id_from_key
from anchorline.operators.skew import expand_counts, split_hot_join

SCOPED_COLUMNS = ["user_key", "user_id", "tx_id", "tx_date", "ts", "category", "payment", "amount"]


def scope_transactions(
    tx: DataFrame,
    vocab: Vocabulary,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """In-scope purchase rows dated in ``[start, end]``, repeats kept.

    Adds the resolved ``user_id`` (NULL when the key does not parse; the row
    is kept) and the ``category`` (fuel or store).
    """
    cond = in_scope(vocab)
    if start is not None:
        cond = cond & (F.col("tx_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("tx_date") <= F.lit(end))
    return tx.where(cond).select(
        "user_key",
        user_id_from_key(F.col("user_key")).alias("user_id"),
        "tx_id",
        "tx_date",
        "ts",
        category(F.col("business"), vocab).alias("category"),
        "payment",
        "amount",
    )


def key_day_gaps(scoped: DataFrame) -> DataFrame:
    """Days between successive purchase days of each raw key.

    One row per distinct ``(user_key, tx_date)`` with ``day_gap`` = days since
    the key's previous purchase day, NULL on its first day.  Each key's
    distinct days are gathered into one sorted array by a partially
    aggregated ``collect_set``: the array holds at most one entry per
    calendar day of the history, so a key holding a large share of all
    purchases still yields a small array, and no window sort is needed.  Of
    the rows of one key and day, exactly one carries this gap; all others
    have a gap of 0.
    """
    days = scoped.groupBy("user_key").agg(F.array_sort(F.collect_set("tx_date")).alias("_days"))
    prev = F.concat(F.array(F.lit(None).cast("date")), F.slice(F.col("_days"), 1, F.size("_days") - 1))
    pairs = F.arrays_zip(F.col("_days").alias("tx_date"), prev.alias("prev"))
    return days.select("user_key", F.explode(pairs).alias("_d")).select(
        "user_key",
        F.col("_d.tx_date").alias("tx_date"),
        F.datediff(F.col("_d.tx_date"), F.col("_d.prev")).alias("day_gap"),
    )


def with_row_gaps(scoped: DataFrame) -> DataFrame:
    """Adds ``gap_days`` to every scoped row, repeats kept.

    ``gap_days`` is the days since the previous in-scope row of the same raw
    key in date order: the key's day gap on the first row of each day (NULL
    on the key's first day) and 0 on the other rows of that day.  The first
    row of a day is the smallest by (ts, tx_id, payment, amount, category),
    NULLs first, so the result is deterministic.

    Rows are handled as distinct rows with a multiplicity, so exact copies
    (however many) are counted by an aggregation and expanded at the end.
    """
    order = F.struct("ts", "tx_id", "payment", "amount", "category")
    counted = scoped.groupBy(*SCOPED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    firsts = counted.groupBy("user_key", "tx_date").agg(F.min(order).alias("_first"))
    prev = F.lag("tx_date").over(Window.partitionBy("user_key").orderBy("tx_date"))
    firsts = firsts.select(
        F.col("user_key").alias("_key"),
        F.col("tx_date").alias("_day"),
        "_first",
        F.datediff(F.col("tx_date"), prev).alias("_gap"),
    )
    joined = counted.join(
        firsts,
        F.col("user_key").eqNullSafe(F.col("_key")) & (F.col("tx_date") == F.col("_day")),
    )
    expanded = expand_counts(joined, "_n")
    is_first = (order == F.col("_first")) & (F.col("_copy") == 1)
    gap = F.when(is_first, F.col("_gap")).otherwise(F.lit(0))
    return expanded.select(*SCOPED_COLUMNS, gap.alias("gap_days"))


def tx_before_anchor(
    scoped: DataFrame,
    cohort: DataFrame,
    skew: SkewParams,
    carry: tuple[str, ...] = ("t0", "label"),
    cohort_rows: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Every scoped row of a cohort user dated strictly before the user's ``t0``.

    The cohort is one row per user.  When its counted size ``cohort_rows`` is
    within the broadcast bound it is broadcast and purchases are never
    shuffled for the join; otherwise the join splits off the hottest users
    (bounded broadcast) so that a fleet account holding a large share of all
    purchases does not end up in a single join task.  ``hot`` names those
    users where they are known already; else ``scoped`` is counted for them.
    """
    dim = cohort.select("user_id", *carry)
    facts = scoped.where(F.col("user_id").isNotNull())
    if cohort_rows is not None and cohort_rows <= skew.broadcast_rows:
        joined = facts.join(F.broadcast(dim), "user_id")
    else:
        joined = split_hot_join(facts, dim, "user_id", skew, hot=hot)
    return joined.where(F.col("tx_date") < F.col("t0"))
