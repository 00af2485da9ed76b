"""The operators applied to whole tables.

Each function takes the session and a folder that holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontaminate, embeddings, language, licenses, line_dedup, mixing, quality, secrets, sharding, simhash, url_filter
from ._common import word_count

SHARDS = 16

URL_RULES = (
    url_filter.Rule("net", "/", allow=False),
    url_filter.Rule("example.net", "/en/", allow=True),
    url_filter.Rule("example.com", "/de/", allow=False),
    url_filter.Rule("org", "/fr/", allow=True),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select("doc_id", simhash.hexadecimal(F.col("value")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id``, ``item_id``, ``covered`` (share of the item)."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), "page_id", URL_RULES)


def _mix(docs: DataFrame) -> DataFrame:
    return mixing.mix_sources(docs, key="doc_id", source="source", size=word_count(F.col("text")),
                              quality=mixing.clean_share(F.col("text")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``."""
    return (_mix(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that resemble earlier ones: ``doc_id``, ``text``, ``removed_lines``."""
    return (line_dedup.remove_repeated_lines(_table(spark, folder, "documents"), "doc_id", "text")
            .select("doc_id", "text", "removed_lines"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, digest of the certain spans, and all spans."""
    return secrets.span_digests(secrets.scan_secrets(_table(spark, folder, "documents"), "doc_id", "text"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law`` (what decides),
    ``shard``, ``slot``, ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                     F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    # Both shards come from one key, also where doc_id is NULL and the row stands in for it.
    record = sharding.stable_key(docs, "doc_id")
    placed = (docs.withColumn("shard", sharding.rendezvous_shard(record, [1.0] * SHARDS))
              .withColumn("grown_shard", sharding.rendezvous_shard(record, [1.0] * (SHARDS + 1))))
    return (sharding.number_within_shards(placed, "shard", ["doc_id"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def _judged(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    # Documents carry no url: the source stands for the host, its language for a section of it.
    return quality.judge_quality(docs, _table(spark, folder, "labels"), key="doc_id", text="text", host="source", path="lang",
                                 label="quality")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``quality`` (probability of being good), ``kept``."""
    return _judged(spark, _table(spark, folder, "documents"), folder)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses of every document: ``doc_id``, ``digest``, ``license`` of the whole text, ``notices`` in its lines."""
    return licenses.scan_licenses(_table(spark, folder, "documents"), "doc_id", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``accepted``.

    A quarter of the documents, drawn by id, is held out: nothing is learned from them, so they show how often predictions are right.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out)
    learned = language.learn_languages(docs.where("not held_out"), "text", "lang")
    return language.identify_language(docs.select("doc_id", "held_out", "text"), "text", learned).drop("text")
