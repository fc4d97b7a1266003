"""From raw documents to packed token rows, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of the source tables.  ``run`` writes every stage's
result as a table, so that a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.llm import decontamination, language, mixing, near_copies, packing
from anchorline.llm.common import corpus_table
from anchorline.llm.queries import word_count
from anchorline.session import scratch_path


def keep_known_languages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops documents in which no language can be told: those without a letter.

    Without any labelled document there is no model to ask, and letters are
    looked for directly.
    """
    model = language.train(documents)
    if not model.families:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    told = language.identify(documents.select(F.struct("*").alias("row"), "text"), model)
    return told.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_copies.keep_one_per_group(documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.remove_contaminated(documents, corpus_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Repeats or drops documents so that each source gets its target share of words."""
    return mixing.apply_mix(documents, word_count("text"))


def pack_tokens(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Packs the mix into rows of token ids."""
    return packing.pack_tokens(documents)


STAGES = [
    ("known_languages", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("packed_tokens", pack_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``root`` and returns the packed rows."""
    rows = corpus_table(spark, root, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, rows, root).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
    return rows
