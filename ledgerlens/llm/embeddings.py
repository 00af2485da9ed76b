"""Near-duplicate embeddings by spherical k-means cells.

Vectors are assigned to the centroids they are most similar to; inside a cell
all cosines are computed as blocked matrix products, in double precision.  A
vector near the border of its cell also visits the neighbouring cells, so that
close pairs on both sides of a border are found.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import written

from ._common import broadcast_if_small
from .components import connected_components

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_COSINE = 0.9
# Unit vectors at the least cosine are 2 * REACH apart, so of two that a border parts one lies within REACH of it.
REACH = math.sqrt(2 - 2 * LEAST_COSINE) / 2 + 1e-9
# Where vectors spread over many directions, little of the difference between two of them points across one border.
# This many standard deviations of that part are covered: all pairs up to nine directions, 99.7% of the pairs at the
# least cosine that a border parts beyond that, and more of the closer ones.  ``math.inf`` finds every pair, at many visits each.
DEVIATIONS = 3.0
# Centroids are fitted on a sample of this many vectors for each cell; all vectors are assigned and compared.
TRAINING_PER_CELL = 40
# The sample holds about this many vectors at most, however large the table.
MOST_TRAINING = 1_000_000
# Far above the rounding errors of similarities and distances.
ROUNDING = 1e-7
BLOCK_ROWS = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps very large and very small vectors in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(sample: DataFrame, cells: int) -> np.ndarray:
    """Centroids of spherical k-means over the column ``vector``; only they come to the driver."""
    # Dividing by the largest component keeps very large and very small vectors in range.
    scaled = (sample.withColumn("largest", F.array_max(F.transform("vector", F.abs)))
              .select(array_to_vector(F.transform("vector", lambda c: c / F.col("largest"))).alias("features")))
    model = KMeans(k=max(cells, 2), distanceMeasure="cosine", initMode="random", maxIter=10, seed=1).fit(scaled)
    centroids = np.array(model.clusterCenters())
    # A cell whose vectors cancel out has no direction.
    return _unit(centroids[np.isfinite(centroids).all(axis=1)])


def _visits(unit: np.ndarray, centroids: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The own cell of each vector, and a matrix of the cells that it visits.

    The border between two cells is the plane on which both centroids are equally similar, so the distance
    of a vector to it is the difference in similarity over the distance of the centroids.  ``borders`` holds
    the difference up to which a vector visits, for each pair of cells.
    """
    likeness = unit @ centroids.T
    home = likeness.argmax(axis=1)
    return home, likeness.max(axis=1, keepdims=True) - likeness <= borders[home]


def _fitted_to(centroids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids cut or filled with zeros to ``length``, and the width of the border between each two."""
    fitted = np.zeros((len(centroids), length))
    shared = min(length, centroids.shape[1])
    fitted[:, :shared] = centroids[:, :shared]
    products = fitted @ fitted.T
    squares = products.diagonal()
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * products, 0))
    # The participation ratio: about how many directions the centroids spread over.
    directions = max(squares.sum() ** 2 / max((products ** 2).sum(), ROUNDING), 1.0)
    return fitted, REACH * min(1.0, DEVIATIONS / math.sqrt(directions)) * apart + ROUNDING


def _assign(distinct: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row for each cell that a vector visits, its own (``home``) included."""
    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = {}
        for batch in batches:
            for length, same in batch.groupby(batch["vector"].map(len)):
                if length not in fitted:
                    fitted = {length: _fitted_to(centroids, length)}
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at:at + BLOCK_ROWS]
                    unit = _unit(np.stack(part["vector"]).astype("f8"))
                    home, near = _visits(unit, *fitted[length])
                    row, cell = np.nonzero(near)
                    visited = np.split(cell, np.cumsum(near.sum(axis=1))[:-1])
                    yield pd.DataFrame({
                        "cell": cell, "length": length, "home": home[row], "node": part["node"].to_numpy()[row],
                        "copies": part["copies"].to_numpy()[row], "visited": [visited[r] for r in row],
                        "unit": [unit[r].tobytes() for r in row]})
    return distinct.select("node", "copies", "vector").mapInPandas(
        visits, "cell int, length int, home int, node long, copies long, visited array<int>, unit binary")


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of the rows and columns of a matrix of links."""
    rows, columns = np.arange(len(linked)), np.full(linked.shape[1], len(linked))
    while True:
        columns_now = np.minimum(columns, np.where(linked, rows[:, None], len(linked)).min(axis=0))
        rows_now = np.minimum(rows, np.where(linked, columns_now, len(linked)).min(axis=1))
        if (rows_now == rows).all() and (columns_now == columns).all():
            return rows, columns
        rows, columns = rows_now, columns_now


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Links between the visitors and the residents of one block of a cell.

    Gives each vector's number of links found here and a ``root`` that linked vectors share.
    Pairs of residents, and pairs in which each visits the other's cell, turn up twice and are
    counted for one side each time.
    """
    visitors, residents = block[~block["resident"]], block[block["resident"]]
    nothing = pd.DataFrame({"node": [], "links": [], "root": []}).astype("int64")
    if visitors.empty or residents.empty:
        return nothing
    a, b = (np.frombuffer(b"".join(side["unit"]), "f8").reshape(len(side), -1) for side in (visitors, residents))
    node_a, node_b = visitors["node"].to_numpy(), residents["node"].to_numpy()
    linked = (a @ b.T >= LEAST_COSINE) & (node_a[:, None] != node_b)
    keep_a, keep_b = linked.any(axis=1), linked.any(axis=0)
    if not keep_a.any():
        return nothing
    linked, visitors, residents = linked[np.ix_(keep_a, keep_b)], visitors[keep_a], residents[keep_b]
    node_a, node_b = node_a[keep_a], node_b[keep_b]
    at_home = visitors["home"].to_numpy()
    others = np.unique(at_home)
    returned = np.array([np.isin(others, cells) for cells in residents["visited"]])[:, np.searchsorted(others, at_home)].T
    for_a = linked @ residents["copies"].to_numpy()
    for_b = visitors["copies"].to_numpy() @ (linked & ~returned)
    group_a, group_b = _groups(linked)
    return pd.DataFrame({"node": np.concatenate([node_a, node_b]), "links": np.concatenate([for_a, for_b]),
                         "root": node_a[np.concatenate([group_a, group_b])]})


def _links(visits: DataFrame) -> DataFrame:
    """(``node``, ``links``, ``root``) from all cells, each cut by vector length and into blocks of about ``BLOCK_ROWS`` by ``BLOCK_ROWS``."""
    sizes = visits.groupBy(F.col("cell").alias("of"), F.col("length").alias("of_length")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("visitor_blocks"),
        F.greatest(F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK_ROWS), F.lit(1)).alias("resident_blocks"))
    placed = visits.join(broadcast_if_small(written(sizes)), (F.col("cell") == F.col("of")) & (F.col("length") == F.col("of_length")))

    def side(resident: bool, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("node"), F.col(own)).alias(own)
        return placed.select("cell", "length", "home", "node", "copies", "visited", "unit", F.lit(resident).alias("resident"), mine,
                             F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    visitors = side(False, "visitor_blocks", "resident_blocks")
    residents = side(True, "resident_blocks", "visitor_blocks").where(F.col("home") == F.col("cell"))
    return (visitors.unionByName(residents).groupBy("cell", "length", "visitor_blocks", "resident_blocks")
            .applyInPandas(_compare, "node long, links long, root long"))


def near_duplicate_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``LEAST_COSINE`` or more.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest key that links reach, and the vector with that key is
    the one kept.  Vectors that are NULL, zero or hold NULL or non-finite components link
    with nothing, and others only with those of their own length.

    Equal vectors are compared once.  Cells number about the square root of the vectors.  Centroids are
    fitted on vectors of the most common length; no link depends on where they lie.
    """
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))) & F.exists(values, lambda c: c != 0)
    rows = written(vectors.select(F.col(key).alias("key"), F.when(sound, values).alias("vector")))
    usual = rows.agg(F.mode(F.size("vector"))).first()[0] if not rows.where("vector is not null").isEmpty() else 0
    distinct = written(rows.where("vector is not null").groupBy("vector")
                       .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
                       .withColumn("node", F.monotonically_increasing_id()))
    n = distinct.count()
    if n == 0:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"),
                           F.lit(True).alias("kept"))
    cells = math.ceil(math.sqrt(n))
    training = min(TRAINING_PER_CELL * cells, MOST_TRAINING)
    centroids = fit_cells(distinct.where((F.size("vector") == usual) & (F.pmod(F.xxhash64("node"), F.lit(n)) < training)), cells)

    found = written(_links(written(_assign(distinct, centroids))))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "of")
    nodes = (distinct.join(counts, "node", "left").join(groups, F.col("node") == F.col("of"), "left")
             .select("vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    firsts = nodes.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("component_id"))
    nodes = nodes.join(firsts, F.col("component") == F.col("of")).select("vector", "n_links", "component_id")
    component = F.coalesce("component_id", "key")
    return (rows.join(nodes, "vector", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("key") == component).alias("kept")))
