"""Spark session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings of the jobs.  Adaptive execution re-plans every shuffle
# from its measured size: it turns a sort-merge join into a broadcast join
# when one side turns out small, splits skewed join partitions, and merges
# small shuffle partitions.  Timestamps are wall-clock without a zone, so the
# session zone is pinned to UTC to keep date truncation stable.  Streaming
# state (one row per user, deduplication keys, sessions) is kept in RocksDB
# so it can exceed executor memory, with changelog checkpointing to keep each
# micro-batch commit small.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "anchorline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Creates (or reuses) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    In local mode a fresh scratch folder is used when the setting is unset;
    on a cluster the setting is required, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="anchorline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder for intermediate tables under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}"


def stash(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table under the shared checkpoint folder and reads it back.

    Cuts the lineage like ``checkpoint()``, but computes ``df`` only once and
    gives the planner the table's real size.  Each call writes a new folder.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def subfolders(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names of the folders directly in ``path``, and whether Spark finished writing each."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    folder = Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = [entry.getPath() for entry in files.listStatus(folder) if entry.isDirectory()]
    return {entry.getName(): files.exists(Path(entry, "_SUCCESS")) for entry in found}
