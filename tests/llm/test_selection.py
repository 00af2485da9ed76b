"""Mixing, sharding, quality and the pipeline that joins them."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import mixing, quality, queries, sharding
from ledgerlens.llm._common import word_count
from ledgerlens.session import checkpoint_dir

from .made_up import WORD, documents, prose


def slow_targets(sizes, weights, most):
    """Share the total by weight again and again until no source is above its limit."""
    names = sorted((name for name in sizes if name is not None), key=lambda name: name.encode()) + [None] * (None in sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while free:
        shares = {name: left * weight[name] / sum(weight[x] for x in free) for name in free}
        full = {name for name in free if shares[name] > most * sizes[name]}
        if not full:
            return target | shares
        for name in full:
            target[name] = float(most * sizes[name])
        left, free = left - sum(target[name] for name in full), free - full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_mix_reaches_its_targets(spark, seed):
    draw = random.Random(seed)
    names = [None, "a", "B", "é", "src10", "src2"]
    texts = [None, "", "one"] + [prose(i, draw.randint(1, 30)) for i in range(400)]
    sources = [draw.choices(names, [30, 3, 2, 20, 1, 1])[0] for _ in texts]
    docs = documents(spark, texts, sources.__getitem__)

    def mix():
        return mixing.mix_sources(docs, key="doc_id", source="source", size=word_count(F.col("text")), quality=mixing.clean_share(F.col("text")))

    rows = mix().orderBy("doc_id").collect()
    assert rows == mix().orderBy("doc_id").collect()
    assert [row["size"] for row in rows] == [len(WORD.findall(text or "")) for text in texts]
    sizes, taken = dict.fromkeys(sources, 0), dict.fromkeys(sources, 0)
    for source, row in zip(sources, rows):
        sizes[source] += row["size"]
        taken[source] += row["size"] * row["copies"]
    targets = slow_targets(sizes, (5.0, 2.0, 1.0), 3)
    for source, row in zip(sources, rows):
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(targets[source])
        # Whole passes come first, so copies of one source differ by one at most.
        assert int(row["target"] / row["source_size"]) <= row["copies"] <= min(3, int(row["target"] / row["source_size"]) + 1)
    assert all(abs(taken[source] - targets[source]) <= 30 for source in sizes)


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "big").otherwise("a").alias("source"))
    good = F.col("doc_id") % 2 == 0
    mixed = mixing.mix_sources(docs, key="doc_id", source="source", size=F.lit(1), quality=F.when(good, 1.0).otherwise(0.2), weights=(1.0, 1.0))
    taken = mixed.where("doc_id < 3000 and copies > 0")
    assert taken.where(good).count() > 1.5 * taken.where(~good).count()


def test_adding_a_shard_moves_records_only_into_it(spark):
    docs = documents(spark, ["x"] * 3000)
    both = sharding.assign_shards(sharding.assign_shards(docs, "doc_id", [1.0] * 8, "few"), "doc_id", [1.0] * 8 + [2.0], "more").collect()
    moved = [row for row in both if row["few"] != row["more"]]
    assert {row["more"] for row in moved} == {8}
    assert 0.15 < len(moved) / len(both) < 0.25
    numbered = sharding.number_within_shards(sharding.assign_shards(docs, "doc_id", [1.0] * 8), "shard", ["doc_id"]).collect()
    for shard in range(8):
        slots = sorted(row["slot"] for row in numbered if row["shard"] == shard)
        assert slots == list(range(len(slots))) and slots


def test_rows_without_key_spread_and_bad_weights_are_refused(spark):
    rows = spark.createDataFrame([(None, f"t{i}") for i in range(200)], "doc_id long, text string")
    assert sharding.assign_shards(rows, "doc_id", [1.0] * 4).select("shard").distinct().count() == 4
    assert sharding.assign_shards(rows, "doc_id", [0.0, 1.0]).select("shard").distinct().collect() == [(1,)]
    with pytest.raises(ValueError):
        sharding.assign_shards(rows, "doc_id", [0.0])
    assert sharding.number_within_shards(sharding.assign_shards(rows.where("false"), "doc_id", [1.0]), "shard", ["doc_id"]).collect() == []


def judge(docs, labels):
    return quality.judge_quality(docs, labels, key="doc_id", text="text", host="source", path="lang", label="quality")


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    rows = judge(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").collect()
    right = sum(row["kept"] == (row["quality"] == 1) for row in judge(docs, labels.where(~held_out)).select("doc_id", "kept").join(
        labels.where(held_out).select("doc_id", "quality"), "doc_id").collect())
    assert len(rows) > 100 and right / len(rows) > 0.95


def test_quality_with_missing_values_and_labels(spark):
    texts = [None, "", prose(1), "$$$ %%% ###", prose(2, 30_000)]
    docs = documents(spark, texts, [None, "a", "a", None, "b"].__getitem__)
    labels = spark.createDataFrame([(2, 1), (3, 0), (4, 1), (9, 1), (1, None)], "doc_id long, quality int")
    rows = judge(docs, labels).collect()
    assert sorted(row["doc_id"] for row in rows) == [0, 1, 2, 3, 4] and all(0 <= row["quality"] <= 1 for row in rows)
    assert all(row["kept"] for row in judge(docs, labels.where("quality = 1")).collect())
    assert judge(docs.where("false"), labels).collect() == []


def test_sparse_sites_are_drawn_to_the_level_above(spark):
    rows = [("big", "x", 0.9)] * 300 + [("bad", "x", 0.1)] * 300 + [("new", "x", 0.0)]
    rates = {row["host"]: row["rate"] for row in quality.site_rates(spark.createDataFrame(rows, "host string, path string, probability double")).collect()}
    assert rates["big"] == pytest.approx(0.9, abs=0.02) and rates["bad"] == pytest.approx(0.1, abs=0.02)
    assert 0.05 < rates["new"] < 0.5


def pipeline_folder(spark, folder, texts, labels):
    documents(spark, texts, lambda i: f"s{i % 3}").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    good = [prose(i, 80) for i in range(60)]
    texts = good + [good[0], good[1] + " end", "### $$$ %%% @@@ " * 20, prose(70) + " " + prose(500, 40), None]
    folder = pipeline_folder(spark, tmp_path, texts, [(i, 1, 0) for i in range(0, 60, 2)] + [(62, 0, 0)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
    assert set(range(60)) <= kept["quality"] and 62 not in kept["quality"]
    assert {0, 1} <= kept["near_duplicates"] and not {60} & kept["near_duplicates"]
    assert set(range(60)) == kept["decontamination"] & set(range(60)) and 63 not in kept["decontamination"]
    assert kept["sharding"] == kept["mixing"] <= kept["decontamination"]
    assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
    assert docs.where("copies <> 7").count() == 0


def test_pipeline_leaves_only_its_result(spark, tmp_path):
    folder = pipeline_folder(spark, tmp_path, [prose(i, 80) for i in range(20)], [(0, 1, 0)])
    shared = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(shared.glob("table-*"))
    result = corpus_pipeline.run(spark, folder)
    assert len(set(shared.glob("table-*")) - before) == 1
    assert "shard" in result.columns and result.count() > 0


def test_pipeline_over_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, pipeline_folder(spark, tmp_path, [], [])).collect() == []


def test_documents_without_an_id_move_only_into_the_added_shard(spark, tmp_path):
    docs = documents(spark, [prose(i, 5) for i in range(300)]).withColumn("doc_id", F.lit(None).cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.document_shards(spark, str(tmp_path)).collect()
    assert len(rows) == 300 and len({row["shard"] for row in rows}) > 10
    assert all(row["grown_shard"] in (row["shard"], queries.SHARDS) for row in rows)
