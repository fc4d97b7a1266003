"""Keyed tables maintained by upsert from a stream.

Every micro-batch writes the rows it changed to ``<path>/batch_id=<n>``,
replacing that folder, so a batch that is replayed after a failure rewrites
exactly the same files: the table is exactly-once without a transactional
table format.  The current table is the newest row of each key across
batches, picked with an aggregation (skew-safe).

``compact`` folds the batches written so far into few files beside them.  A
compaction counts once Spark has marked it complete; from then on readers take
it instead of the batches it covers and list only the later ones.  It never
touches a batch, so readers and the stream go on while it runs, and one that
stops halfway changes nothing.  Covered batches may be deleted once no reader
that started before the compaction is left.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.session import subfolders

# Hidden from readers of the whole folder.
COMPACTED = "_compacted"
BATCH = re.compile(r"batch_id=(\d+)")
COVERS = re.compile(r"through=(\d+)-.*")


def batch_path(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Writes one batch's changed rows, replacing an earlier attempt of the batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(path, batch_id))


def upsert_writer(path: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that upserts each batch into the table at ``path``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        write_batch(out, path, batch_id)

    return run


def _numbered(spark: SparkSession, path: str, name: re.Pattern, complete: bool) -> dict[int, str]:
    """Folders directly in ``path`` by the number in their name; only those that Spark finished when ``complete``."""
    found = {name.fullmatch(folder): folder for folder, done in subfolders(spark, path).items() if done or not complete}
    return {int(match[1]): os.path.join(path, folder) for match, folder in found.items() if match}


def live_folders(spark: SparkSession, path: str) -> tuple[int, str | None, dict[int, str]]:
    """The last batch that the newest compaction covers (-1 without one), its folder, and the folders of later batches."""
    compactions = _numbered(spark, os.path.join(path, COMPACTED), COVERS, complete=True)
    last = max(compactions, default=-1)
    batches = _numbered(spark, path, BATCH, complete=False)
    return last, compactions.get(last), {n: folder for n, folder in batches.items() if n > last}


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows under ``path`` with the ``batch_id`` that wrote them; empty when no batch has been written yet."""
    full = f"{schema}, batch_id long"
    _, compacted, later = live_folders(spark, path)
    parts = []
    if compacted:
        parts.append(spark.read.schema(full).parquet(compacted))
    if later:
        parts.append(spark.read.schema(full).option("basePath", path).parquet(*[later[n] for n in sorted(later)]))
    if not parts:
        return spark.createDataFrame([], full)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def newest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key, with the ``batch_id`` that wrote it."""
    values = [c for c in batches.columns if c not in keys]
    newest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_current(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of every key in the table at ``path``."""
    return newest_rows(read_batches(spark, path, schema), keys).drop("batch_id")


def read_changes(spark: SparkSession, path: str, before_batch: int, schema: str) -> DataFrame:
    """Rows written by batches before ``before_batch``."""
    return read_batches(spark, path, schema).where(F.col("batch_id") < before_batch)


def data_files(spark: SparkSession, path: str, schema: str) -> int:
    """Number of data files that a reader of the table opens."""
    return len(read_batches(spark, path, schema).inputFiles())


def compact(spark: SparkSession, path: str, schema: str, keys: list[str] | None = None, sort_by: str | None = None) -> bool:
    """Folds all finished batches into few files; False when that would not make them fewer.

    With ``keys`` only the newest row of each stays, else all rows.  Rows that
    share ``sort_by`` stand together, so that readers of a few of its values
    skip most of the data.  Rows keep
    their ``batch_id``, so a batch that the stream replays afterwards still
    tells its own rows from earlier ones.  File sizes follow
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    covered, _, later = live_folders(spark, path)
    finished = _numbered(spark, path, BATCH, complete=True)
    # A batch that is being written ends the range; those after it wait for the next compaction.
    through = min((n for n in later if n not in finished), default=max(later, default=-1) + 1) - 1
    if through <= covered:
        return False
    rows = read_batches(spark, path, schema).where(F.col("batch_id") <= through)
    files = len(rows.inputFiles())
    if files < 2:
        return False
    folded = newest_rows(rows, keys) if keys else rows
    together = [sort_by] if sort_by else []
    sized = folded.hint("rebalance", *together).coalesce(files)
    if sort_by:
        sized = sized.sortWithinPartitions(sort_by)
    sized.write.parquet(os.path.join(path, COMPACTED, f"through={through}-{uuid.uuid4().hex}"))
    return True
