"""Erasing the personal data of inactive users from every source table.

Users are followed through both identity bridges: their contacts to e-mail
events, their devices to app events.  An event stays as long as anyone who is
kept shares its contact id or device.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorline.functions import user_id_from_key, user_id_from_text
from anchorline.plans.tables import write_table
from anchorline.session import stash
from anchorline.sources import SCHEMAS, Sources, table_path


class ErasureIncomplete(RuntimeError):
    """A cleaned table still names an erased user."""


def _owner(name: str) -> Column:
    """The user that a row of the table names; the event logs name one through a bridge only."""
    if name == "contacts":
        return user_id_from_text(F.col("user_id"))
    return F.col("user_id") if name in ("users", "devices") else user_id_from_key(F.col("user_key"))


def inactive_users(src: Sources, since: dt.date) -> DataFrame:
    """``_gone``: users registered before ``since`` without any activity, purchase or points movement from then on."""
    days = {"app_activity": F.to_date("ts"), "tx_headers": F.col("tx_date"), "points_ledger": F.col("tx_date")}
    recent = [getattr(src, n).where(day >= F.lit(since)).select(_owner(n).alias("_gone")).distinct() for n, day in days.items()]
    old = src.users.where(F.to_date("registered_at") < F.lit(since)).select(F.col("user_id").alias("_gone"))
    return old.join(reduce(DataFrame.unionByName, recent), "_gone", "left_anti").distinct()


def _orphaned(bridge: DataFrame, gone: DataFrame, key: Column, owner: Column) -> DataFrame:
    """``_key``: bridge keys of which every row belongs to an erased user."""
    rows = bridge.select(key.alias("_key"), owner.alias("_gone")).where(F.col("_key").isNotNull())
    marked = rows.join(gone.withColumn("_erased", F.lit(True)), "_gone", "left")
    kept = F.count_if(F.col("_erased").isNull())
    return marked.groupBy("_key").agg(kept.alias("_kept")).where(F.col("_kept") == 0).select("_key")


def erase(src: Sources, gone: DataFrame) -> Sources:
    """``src`` without the rows of the users in ``gone`` (``_gone``); all other rows stay as they are."""
    tables = {}
    for name in ("users", "app_activity", "tx_headers", "points_ledger", "contacts", "devices"):
        tables[name] = getattr(src, name).join(gone, _owner(name) == F.col("_gone"), "left_anti")
    contacts = _orphaned(src.contacts, gone, F.lower("contact_id"), _owner("contacts"))
    for name in ("email_sent", "email_opens"):
        tables[name] = getattr(src, name).join(contacts, F.lower("subscriber_key") == F.col("_key"), "left_anti")
    devices = _orphaned(src.devices, gone, F.col("device_id"), _owner("devices"))
    tables["app_events"] = src.app_events.join(devices, F.col("device_id") == F.col("_key"), "left_anti")
    return src.replace(**tables)


def erase_inactive_users(src: Sources, since: dt.date, folder: str) -> DataFrame:
    """Writes cleaned copies of all tables to ``folder`` and returns ``(table_name, kept, erased)``.

    Fails when a copy still names an erased user.  Applied to its own result,
    it erases nothing.
    """
    spark = src.users.sparkSession
    gone = stash(inactive_users(src, since), "erased-users")
    cleaned = erase(src, gone)
    counts = []
    for name in SCHEMAS:
        write_table(getattr(cleaned, name), table_path(folder, name))
        stored = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
        if name not in ("email_sent", "email_opens", "app_events"):
            left = stored.join(gone, _owner(name) == F.col("_gone"), "left_semi").limit(1).count()
            if left:
                raise ErasureIncomplete(f"{os.path.join(folder, name)} still names an erased user")
        kept = stored.count()
        counts.append((name, kept, getattr(src, name).count() - kept))
    return spark.createDataFrame(counts, "table_name string, kept bigint, erased bigint")
