"""Merkle manifest of a dataset: one digest for all records, and proofs for each.

Records are the leaves of one tree per group (such as a language), in key
order; the roots of these trees, in the order of their groups, are the leaves
of a last tree.  Every ``ARITY`` neighbours, fewer at the end, become the
SHA-256 of their concatenated digests, until one is left.

Trees are built as append logs.  A builder takes an aligned run of ``RUN``
leaves and appends every node once it is complete, so its log is in
postorder: a node stands behind all nodes below it, and its position follows
from the number of leaves up to its last one (``log_position``).  Proofs read
siblings at these positions, with no links or searches.  The last node of each
log is a leaf of the next storey, which has one leaf for ``RUN`` of the storey
below, so a few storeys hold any dataset and no task holds more than one run.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import OrderBy, global_rank
from ledgerlens.session import written

from ._common import broadcast_if_small

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARITY = 8
# Levels that one builder completes, and the leaves below them.
LEVELS = 4
RUN = ARITY ** LEVELS

_STEPS = "array<struct<before:string,after:string>>"
_LOG = pa.schema([("tree", pa.string()), ("run", pa.int64()), ("leaves", pa.int64()), ("nodes", pa.list_(pa.string()))])
_PATH = pa.schema([("tree", pa.string()), ("index", pa.int64()),
                   ("above", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values: each as its number of UTF-8 bytes, a colon and its text; ``-`` if missing."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def node_digest(digests: list[str]) -> str:
    """Digest of an inner node over the hex digests of its children."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def log_position(level: int, index: int, leaves: int) -> int:
    """Position (from 0) of a node in the log of a tree with ``leaves`` leaves.

    The node is complete with its last leaf.  Up to there the log holds a node for every full
    subtree of each size, and then the nodes that end with the same leaf, lowest first.
    """
    last = min((index + 1) * ARITY ** level, leaves) - 1
    position = level
    while last:
        position += last
        last //= ARITY
    return position


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` up to ``levels`` above them, in the order in which they are complete."""
    log, open_nodes = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves):
        log.append(node)
        open_nodes[0].append(node)
        for level in range(levels):
            if len(open_nodes[level]) < ARITY and i < len(leaves) - 1:
                break
            node = node_digest(open_nodes[level])
            open_nodes[level].clear()
            open_nodes[level + 1].append(node)
            log.append(node)
    return log


def levels_over(leaves: int) -> int:
    """Levels above ``leaves`` leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


def siblings(log: list[str], leaf: int, leaves: int, levels: int) -> list[tuple[str, str]]:
    """What stands before and after the path of a leaf, level by level, as concatenated digests."""
    steps = []
    for level in range(levels):
        at, nodes = leaf // ARITY ** level, -(-leaves // ARITY ** level)
        first = at - at % ARITY
        digests = [log[log_position(level, i, leaves)] for i in range(first, min(first + ARITY, nodes))]
        steps.append(("".join(digests[:at - first]), "".join(digests[at - first + 1:])))
    return steps


def fold(digest: str, steps: list[tuple[str, str]]) -> str:
    """The root that follows from a leaf and the siblings along its path."""
    for before, after in steps:
        digest = node_digest([before, digest, after])
    return digest


def _run_levels(tree_leaves: int) -> int:
    """Levels that each builder of a tree completes: all of its own, or fewer if the tree ends below."""
    return min(LEVELS, levels_over(tree_leaves))


def _build(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one frame for each storey.

    ``leaves`` has ``tree``, ``index`` (from 0 in each tree), ``leaves`` (their number in the tree) and ``digest``.
    """
    def build(key: tuple, table: pa.Table) -> pa.Table:
        tree, run = (k.as_py() for k in key)
        total = table["leaves"][0].as_py()
        nodes = append_log(table.sort_by("index")["digest"].to_pylist(), _run_levels(total))
        return pa.Table.from_pylist([{"tree": tree, "run": run, "leaves": total, "nodes": nodes}], _LOG)

    storeys = []
    while True:
        runs = leaves.select("tree", F.floor(F.col("index") / RUN).alias("run"), "index", "leaves", "digest")
        logs = written(runs.groupBy("tree", "run").applyInArrow(build, "tree string, run long, leaves long, nodes array<string>"))
        storeys.append(logs)
        taller = logs.where(F.col("leaves") > RUN)
        if taller.isEmpty():
            return storeys
        leaves = taller.select("tree", F.col("run").alias("index"), F.ceil(F.col("leaves") / RUN).alias("leaves"),
                               F.element_at("nodes", -1).alias("digest"))


def _roots(storeys: list[DataFrame]) -> DataFrame:
    """(``tree``, ``digest``): the last node of the log that completes each tree."""
    ends = [logs.where(F.col("leaves") <= RUN).select("tree", F.element_at("nodes", -1).alias("digest")) for logs in storeys]
    return reduce(DataFrame.unionByName, ends)


def _leaf_paths(logs: DataFrame) -> DataFrame:
    """(``tree``, ``index``, ``above``): the siblings from every leaf to the root, given ``above`` for the logs' last nodes."""
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                log = batch.slice(i, 1).to_pylist()[0]
                n = min(RUN, log["leaves"] - log["run"] * RUN)
                steps = [siblings(log["nodes"], leaf, n, _run_levels(log["leaves"])) for leaf in range(n)]
                yield pa.RecordBatch.from_pylist([
                    {"tree": log["tree"], "index": log["run"] * RUN + leaf,
                     "above": [{"before": b, "after": a} for b, a in own] + log["above"]} for leaf, own in enumerate(steps)], _PATH)

    return logs.mapInArrow(paths, f"tree string, index long, above {_STEPS}")


def _with_paths(storeys: list[DataFrame], above: DataFrame) -> DataFrame:
    """The logs of the lowest storey with ``above``: the siblings from their last node to the root of the dataset.

    The argument ``above`` gives them for the root of every ``tree``.
    """
    logs = storeys[-1].join(above, "tree")
    for lower in reversed(storeys[:-1]):
        paths = _leaf_paths(logs).withColumnRenamed("index", "run")
        logs = (lower.where(F.col("leaves") <= RUN).join(above, "tree")
                .unionByName(lower.where(F.col("leaves") > RUN).join(paths, ["tree", "run"])))
    return logs


def manifest(docs: DataFrame, key: str, group: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """Digest, proof and verification of every record.

    ``leaf`` is the digest of a record and ``claimed`` that of a copy to verify (the record's own by default).  Columns:
    ``key``, ``leaf``, ``subroot`` (of its group), ``root`` (of the dataset), ``proof_sha256`` (of all siblings on the way to
    the root), ``folded_root`` (the root that follows from the copy) and ``verified`` (whether that is the root).

    Records without a group form the first group, records without a key come first in theirs, and those that share a key
    are ordered by digest.  An empty table gives an empty manifest.
    """
    # A sign in front tells a missing group from an empty one and keeps the order.
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    records = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"),
                          (leaf if claimed is None else claimed).alias("claimed"))
    ranked = global_rank(records, [OrderBy("tree"), OrderBy("key"), OrderBy("digest")], "place")
    trees = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("leaves"))
    leaves = (ranked.join(broadcast_if_small(written(trees)), "tree")
              .select("tree", (F.col("place") - F.col("first")).alias("index"), "leaves", "key", "digest", "claimed"))
    storeys = _build(leaves)

    subroots = written(_roots(storeys))
    upper_leaves = (global_rank(subroots, [OrderBy("tree")], "place")
                    .select(F.lit("").alias("tree"), (F.col("place") - 1).alias("index"), F.lit(subroots.count()).alias("leaves"),
                            "digest", F.col("tree").alias("group")))
    upper = _build(upper_leaves)
    root = _roots(upper).first()
    top = upper[-1].select("tree").distinct().withColumn("above", F.array().cast(_STEPS))
    above = _leaf_paths(_with_paths(upper, top)).drop("tree").join(upper_leaves.select("index", "group", "digest"), "index")
    logs = _with_paths(storeys, written(above.select(F.col("group").alias("tree"), "above")))
    logs = logs.join(subroots.withColumnRenamed("digest", "subroot"), "tree")

    def prove(table: pa.Table, log: pa.Table) -> pa.Table:
        log = log.to_pylist()[0]
        n, levels = min(RUN, log["leaves"] - log["run"] * RUN), _run_levels(log["leaves"])
        above = [(step["before"], step["after"]) for step in log["above"]]
        proofs, folded = [], []
        for index, copy in zip(table["index"].to_pylist(), table["claimed"].to_pylist()):
            steps = siblings(log["nodes"], index % RUN, n, levels) + above
            proofs.append(node_digest([before + after for before, after in steps]))
            folded.append(fold(copy, steps))
        return pa.table({"key": table["key"], "leaf": table["digest"], "subroot": [log["subroot"]] * len(table),
                         "proof_sha256": proofs, "folded_root": folded})

    key_type = docs.schema[key].dataType.simpleString()
    proved = (leaves.withColumn("run", F.floor(F.col("index") / RUN)).groupBy("tree", "run")
              .cogroup(logs.groupBy("tree", "run"))
              .applyInArrow(prove, f"key {key_type}, leaf string, subroot string, proof_sha256 string, folded_root string"))
    root = F.lit(root["digest"] if root else None)
    return proved.select(F.col("key").alias(key), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
