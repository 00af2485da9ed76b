"""Near-duplicates of documents, lines and vectors against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm import components as graph
from ledgerlens.llm import embeddings, line_dedup, simhash

from .made_up import WORD, components, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] if words else []
    hashes = [xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_comparison_of_all_pairs(spark):
    base = [prose(i, 300) for i in range(12)]
    near = [text + " extra" for text in base[:6]] + [text.replace("ba", "BA") for text in base[:4]]
    texts = [*base, *near, *near, None, "", " \n\t", "one", "One two", "É é É", prose(99, 70_000)]
    got = simhash.near_duplicate_groups(documents(spark, texts), "doc_id", "text")
    rows = got.select("doc_id", simhash.hexadecimal(F.col("value")).alias("hex"), "component_id").orderBy("doc_id").collect()
    expected = [slow_fingerprint(text) for text in texts]
    assert [row["hex"] for row in rows] == [f"{value:016x}" for value in expected]
    assert [row["component_id"] for row in rows] == components(
        len(texts), lambda i, j: (expected[i] ^ expected[j]).bit_count() <= 2)


def test_families_of_close_fingerprints_lose_no_link(spark):
    draw = random.Random(5)
    values = set()
    for _ in range(8):
        centre = draw.getrandbits(64)
        for _ in range(25):
            values.add(centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 3))}))
    values = sorted(value - (1 << 64) if value >> 63 else value for value in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "value long"))
    found = {row["node"]: row["component"] for row in graph.connected_components(links).collect()}
    mask = (1 << 64) - 1
    expected = components(len(values), lambda i, j: ((values[i] ^ values[j]) & mask).bit_count() <= 2)
    assert [found.get(value, value) for value in values] == [values[i] for i in expected]


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {row["node"]: row["component"] for row in
             graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}


def slow_repeated_lines(texts):
    seen, removed = [], {}
    for i, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = WORD.findall(line.translate(LOWER))
            if not words:
                continue
            shingles = {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))}
            if any(5 * len(shingles & other) >= 4 * len(shingles | other) for other in seen):
                removed.setdefault(i, []).append(number)
            seen.append(shingles)
    return removed


def test_repeated_lines_equal_a_comparison_of_all_lines(spark):
    draw = random.Random(3)
    lines = [prose(i, draw.randint(1, 60)).replace("\n", " ") for i in range(60)]
    texts = [None, "", "\n\n", "  Same line \nsame  LINE"]
    for _ in range(60):
        chosen = [draw.choice(lines) for _ in range(draw.randint(1, 6))]
        texts.append("\n".join(line + draw.choice(["", " more", " a few more"]) if draw.random() < 0.5 else line for line in chosen))
    docs = documents(spark, texts)
    removed = slow_repeated_lines(texts)
    assert removed
    got = line_dedup.remove_repeated_lines(docs, "doc_id", "text").orderBy("doc_id").collect()
    assert [row["removed_lines"] for row in got] == [len(removed.get(i, [])) for i in range(len(texts))]
    assert [row["text"] for row in got] == [
        None if text is None else "\n".join(line for n, line in enumerate(text.split("\n")) if n not in removed.get(i, []))
        for i, text in enumerate(texts)]
    assert {row["copies"] for row in got} == {7}


def test_repeated_negative_and_very_large_ids_lose_no_line(spark):
    line = "these words stand in more than one document here"
    rows = [(-5, f"first of all\n{line}"), (7, f"{line}\nunique words of the first"), (7, f"quite another start\nprecious unique words\n{line}"),
            (2 ** 62 + 1, f"{line}\nlast words"), (2 ** 62 + 1, f"{line}\nlast words"), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.remove_repeated_lines(docs, "doc_id", "text").collect()
    texts = ["first of all\n" + line, "unique words of the first", "quite another start\nprecious unique words", "last words", "last words", line]
    assert sorted(r["text"] for r in got) == sorted(texts)
    assert sorted(r["removed_lines"] for r in got) == [0, 0, 1, 1, 1, 1]


def test_vector_groups_against_all_cosines(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    vectors = [list(map(float, centres[i % 40] + draw.normal(size=16) * 0.22)) for i in range(900)]
    vectors += [vectors[0]] * 30 + [[x * 1e200 for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, node string")
    got = embeddings.near_duplicate_vectors(frame, "vec_id", "embedding").orderBy("vec_id").collect()
    unit = np.array(vectors)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    links = np.array([row["n_links"] for row in got])
    assert (links[:len(vectors)] <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.9 * linked.sum() > 0
    assert all(row["n_links"] == 0 and row["kept"] and row["component_id"] == row["vec_id"] for row in got[len(vectors):])
    assert all(row["kept"] == (row["component_id"] == row["vec_id"]) for row in got)
    exact = components(len(vectors), lambda i, j: linked[i, j])
    assert all(exact[row["component_id"]] == exact[row["vec_id"]] for row in got[:len(vectors)])


def test_every_link_in_few_dimensions_and_within_each_length(spark):
    draw = np.random.default_rng(4)
    lengths = [8] * 2500 + [5] * 300 + [11] * 300
    vectors = [draw.normal(size=length) for length in lengths]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = embeddings.near_duplicate_vectors(frame, "vec_id", "embedding").orderBy("vec_id").collect()
    expected = []
    for length in (8, 5, 11):
        unit = np.array([v / np.linalg.norm(v) for v in vectors if len(v) == length])
        expected += ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    assert sum(expected[:2500]) and sum(expected[2500:2800])
    assert [row["n_links"] for row in got] == expected


def test_vectors_stay_on_executors(spark, monkeypatch):
    frame = spark.createDataFrame([(i, [1.0, i % 7 * 10.0]) for i in range(50)], "vec_id long, embedding array<double>")

    def refuse(self):
        raise AssertionError("vectors were collected")
    monkeypatch.setattr(type(frame), "toPandas", refuse)
    assert embeddings.near_duplicate_vectors(frame, "vec_id", "embedding").count() == 50


@pytest.mark.parametrize("run", [
    lambda docs: simhash.near_duplicate_groups(docs, "doc_id", "text"),
    lambda docs: line_dedup.remove_repeated_lines(docs, "doc_id", "text"),
    lambda docs: embeddings.near_duplicate_vectors(docs.withColumn("v", F.lit(None).cast("array<float>")), "doc_id", "v"),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(documents(spark, ["x"]).where("false")).collect() == []
