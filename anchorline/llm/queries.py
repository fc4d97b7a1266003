"""The corpus jobs over stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorline.llm import (
    decontamination,
    language,
    mixing,
    near_copies,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    web_pages,
)
from anchorline.llm import personal_data as personal_data_spans
from anchorline.llm.common import corpus_table

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    documents = corpus_table(spark, root, "documents")
    mix = mixing.mix_sources(documents.select("doc_id", "source", word_count("text").alias("size")))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_copies.near_copy_groups(corpus_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document in a uniform shuffle into eight shards of equal row counts."""
    dealt = sharding.shuffle_into_shards(corpus_table(spark, root, "documents").select("doc_id", "text"), 8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the shared passages."""
    return decontamination.contaminated(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def language_split() -> Column:
    """True for the fifth of the documents that the language model never learns from."""
    return F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(5)) == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a fifth is held out of training."""
    documents = corpus_table(spark, root, "documents").withColumn("held_out", language_split())
    model = language.train(documents.where(~F.col("held_out")))
    return language.identify(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of each document for good, non-toxic text, and which are drawn.

    As many documents are drawn as the labels let expect to be good.
    """
    labels = corpus_table(spark, root, "labels")
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    return quality.resample(corpus_table(spark, root, "documents"), labels.where(good), 1.0 if share is None else share)


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packing.pack_tokens(corpus_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data stands in each document: known formats, and what their contexts reveal."""
    rows = personal_data_spans.find_personal_data(corpus_table(spark, root, "documents"))
    kinds = list(personal_data_spans.FORMATS)

    def told(kind: str) -> Column:
        return F.filter("found", lambda s: s["told"] == kind)

    def places(spans: str | Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"]))

    plain = {k: places(k) for k in kinds}
    return rows.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in kinds],
        F.sha2(personal_data_spans.span_list(plain), 256).alias("base_sha256"),
        personal_data_spans.span_list({k: F.concat(plain[k], places(told(k))) for k in kinds}).alias("spans"),
        F.size("found").cast("bigint").alias("n_by_context"),
    )


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(corpus_table(spark, root, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document loses because an earlier one holds the same 50 words in a row."""
    return repeats.remove_repeats(corpus_table(spark, root, "documents")).drop("kept")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page, without menus, adverts and reader comments."""
    return web_pages.extract_text(corpus_table(spark, root, "pages"))
