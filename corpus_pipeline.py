"""From raw documents to training shards.

Stages run in order, each on what the one before it kept: documents of low
quality go, one document of each near-duplicate group stays, documents that
hold benchmark items go, sources are mixed to their target weights, and every
document gets its shard.  Each takes the session, the documents and the
folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, mixing, quality, sharding, simhash
from ledgerlens.llm._common import broadcast_if_small, without_keys, word_count
from ledgerlens.session import delete_folder, new_folder, temporary_tables, written

SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_quality(docs, labels, key="doc_id", text="text", host="source", path="lang", label="quality")
    return without_keys(docs, "doc_id", judged.where(~F.col("kept")).select("doc_id"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs, "doc_id", "text")
    return without_keys(docs, "doc_id", groups.where("doc_id <> component_id").select("doc_id"))


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without_keys(docs, "doc_id", leaks.select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their weights; a document taken several times is repeated.

    Rows that share an id are taken equally often, and rows without one once.
    """
    text = F.col("text")
    taken = mixing.mix_sources(docs, key="doc_id", source="source", size=word_count(text), quality=mixing.clean_share(text))
    taken = broadcast_if_small(written(taken.groupBy(F.col("doc_id").alias("__of")).agg(F.max("copies").alias("__copies"))))
    copies = F.coalesce("__copies", F.lit(1))
    return (docs.join(taken, F.col("doc_id") == F.col("__of"), "left").where(copies > 0)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", keep_unleaked),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the ``documents`` table in ``folder``.

    Every stage is saved.  What it wrote on the way goes as soon as it is complete, and so does the
    stage before it, so that only the result remains.
    """
    docs, previous = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES:
        saved = new_folder(spark)
        with temporary_tables(spark):
            result = stage(spark, docs, folder)
            result.write.parquet(saved)
        docs = spark.read.schema(result.schema).parquet(saved)
        if previous:
            delete_folder(spark, previous)
        previous = saved
    return docs
