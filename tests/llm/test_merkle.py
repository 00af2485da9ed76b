"""Merkle manifests against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_sha("".join(last[i:i + 8])) for i in range(0, len(last), 8)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> str:
    out = ""
    for level in levels[:-1]:
        first = at // 8 * 8
        out += "".join(d for i, d in enumerate(level[first:first + 8], first) if i != at)
        at //= 8
    return out


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 513, 700])
def test_positions_in_the_log(leaves):
    levels = _levels([_sha(str(i)) for i in range(leaves)])
    log = merkle.append_log(levels[0], len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    for level, nodes in enumerate(levels):
        assert [log[merkle.log_position(level, i, leaves)] for i in range(len(nodes))] == nodes


def _check(spark, rows):
    """The manifest of ``rows`` (id, group, text) with every third copy altered."""
    docs = spark.createDataFrame(rows, "id long, group string, text string")
    fields = [F.col("id"), F.col("group"), F.col("text")]
    altered = F.when(F.col("id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = merkle.manifest(docs.repartition(3), "id", "group", merkle.leaf_digest(*fields), merkle.leaf_digest(*fields[:2], altered))
    groups = {}
    for row in rows:
        groups.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(
            (row[0] is not None, row[0] or 0, _sha("".join(map(_field, row)))))
    trees = [_levels([leaf for _, _, leaf in sorted(groups[g])]) for g in sorted(groups)]
    top = _levels([tree[-1][0] for tree in trees])
    expected = []
    for at, group in enumerate(sorted(groups)):
        for i, (known, key, leaf) in enumerate(sorted(groups[group])):
            proof = _sha(_siblings(trees[at], i) + _siblings(top, at))
            expected.append((key if known else None, leaf, trees[at][-1][0], top[-1][0], proof))
    got = got.collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r[:5])) for r in got)
    for r in got:
        assert r.verified == (r.folded_root == r.root)
        altered_text = r.id is not None and r.id % 3 == 0 and any(t is not None for i, _, t in rows if i == r.id)
        assert r.verified != altered_text


def test_groups_missing_values_and_repeated_keys(spark):
    rows = [(i, ("de", "en", "é", None, "")[i % 5 if i < 40 else 1], f"text {i}") for i in range(150)]
    rows += [(None, "en", "no key"), (7, "en", "same key"), (8, "en", "same"), (8, "en", "same"), (200, "zz", None), (301, "zy", "lone")]
    _check(spark, rows)


def test_trees_of_several_storeys(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "RUN", 8)
    _check(spark, [(i, "big" if i % 10 else f"g{i}", str(i)) for i in range(700)])


def test_one_record_and_none(spark):
    _check(spark, [(1, "en", "x")])
    docs = spark.createDataFrame([], "id long, group string, text string")
    assert merkle.manifest(docs, "id", "group", merkle.leaf_digest(F.col("text"))).count() == 0
