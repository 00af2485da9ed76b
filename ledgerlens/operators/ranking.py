"""Ordering without a single-partition sort: top-k, exact global ranks, tiles.

``top_n`` uses Spark's distributed take-ordered (each task keeps its best
``n`` rows).  ``global_rank`` gives every row its exact 1-based position in a
total order without moving all rows to one task: rows are range-partitioned and
sorted on the order, counted per partition, and a row's rank is its place in
its partition plus the rows of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import written

_KEY = "__order_key"
_PLACE, _PART = "__place", "__part"
_PLACE_BITS = 33


@dataclass(frozen=True)
class OrderBy:
    """One sort column: ascending or descending, NULLs first or last."""

    column: str
    descending: bool = False
    nulls_first: bool = True


def _sort_columns(order: Sequence[OrderBy]) -> list[Column]:
    cols = []
    for o in order:
        c = F.col(o.column)
        if o.descending:
            cols.append(c.desc_nulls_first() if o.nulls_first else c.desc_nulls_last())
        else:
            cols.append(c.asc_nulls_first() if o.nulls_first else c.asc_nulls_last())
    return cols


def top_n(df: DataFrame, order: Sequence[OrderBy], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k)."""
    return df.orderBy(*_sort_columns(order)).limit(n)


def _ascending_key(df: DataFrame, order: Sequence[OrderBy]) -> Column:
    """A struct that sorts ascending exactly as ``order`` does.

    Each column contributes a NULL flag (placing NULLs first or last) and
    its value, negated when descending (numeric columns only).
    """
    fields = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        flag = c.isNotNull() if o.nulls_first else c.isNull()
        value = -c if o.descending else c
        fields += [flag.alias(f"f{i}"), value.alias(f"v{i}")]
    return F.struct(*fields)


def _literal(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return F.struct(*[_literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return F.lit(value).cast(dtype)


def _bucket_expr(key: Column, cuts: list[Column]) -> Column:
    """Number of ``cuts`` (sorted ascending) that are <= ``key``."""
    def count(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= cuts[mid], count(mid + 1, hi)).otherwise(count(lo, mid))
    return count(0, len(cuts))


def sample_cut_points(keyed: DataFrame, n: int, pieces: int, sample_rows: int,
                      seed: int = 3) -> list:
    """``pieces - 1`` ascending cut points of ``keyed[_KEY]`` from a bounded sample."""
    if pieces <= 1 or n == 0:
        return []
    fraction = min(1.0, sample_rows / n)
    sampled = keyed.select(_KEY)
    if fraction < 1.0:
        sampled = sampled.sample(False, fraction, seed)
    keys = [r[0] for r in sampled.orderBy(_KEY).collect()]
    if not keys:
        return []
    cuts = []
    size, longer = divmod(len(keys), pieces)
    for j in range(1, pieces):
        # As with ntile, the first pieces are one longer where the keys do not divide evenly.
        at = j * size + min(j, longer)
        if at >= len(keys):
            break
        k = keys[at]
        if not cuts or k != cuts[-1]:
            cuts.append(k)
    return cuts


def global_rank(df: DataFrame, order: Sequence[OrderBy], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col``: the exact 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for ranks to be
    repeatable.  By default the rows are dealt over ``spark.sql.shuffle.partitions``.
    """
    columns = _sort_columns(order)
    ranged = df.repartitionByRange(partitions, *columns) if partitions else df.repartitionByRange(*columns)
    # The upper bits hold the partition, the lower ones the place in it; written, so that both stay as they are.
    placed = written(ranged.sortWithinPartitions(*columns).withColumn(_PLACE, F.monotonically_increasing_id()))
    part = F.shiftright(_PLACE, _PLACE_BITS)
    # One row for each partition, so these are few.
    offsets, before = [], 0
    for row in sorted(placed.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("rows")).collect(), key=lambda row: row[_PART]):
        offsets.append((row[_PART], before))
        before += row["rows"]
    offsets = df.sparkSession.createDataFrame(offsets, f"{_PART} long, __before long")
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (placed.join(F.broadcast(offsets), part == F.col(_PART))
            .withColumn(rank_col, F.col("__before") + place + 1).drop(_PLACE, _PART, "__before"))


def tile_of_rank(rank: Column, n: Column | int, tiles: int = 5) -> Column:
    """Equal-count tile of a 1-based rank among ``n`` rows (``ntile`` semantics).

    The first ``n mod tiles`` tiles hold one extra row.
    """
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / tiles)
    m = n - q * tiles
    cut = m * (q + 1)
    big = F.floor((rank - 1) / (q + 1)) + 1
    small = m + F.floor((rank - 1 - cut) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= cut, big).otherwise(small).cast("int")


def equal_tiles(df: DataFrame, columns: dict[str, str], key: str, tiles: int = 5, by: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Adds equal-count tiles (``ntile``) of several measures, each within the groups of ``by`` (never NULL) if given.

    ``columns`` names the measure of each tile column.  Measures ascend, NULL first, with ties by ``key``.  Only
    (measure, key) pairs are sorted, all at once; the first pair of each tile then tells every row its tile.  Those come to the
    driver: one fewer than there are tiles, for each measure and group.  ``df`` is read twice; pass a materialized frame.
    """
    group = F.col(by) if by else F.lit(0)
    pairs = df.select(group.alias("group"), F.inline(F.array(*[
        F.struct(F.lit(i).alias("of"), F.col(measure).cast("double").alias("value"), F.col(key).alias("key"))
        for i, measure in enumerate(columns.values())])))
    ranked = global_rank(pairs, [OrderBy("group"), OrderBy("of"), OrderBy("value"), OrderBy("key")], "rank", partitions)
    sizes = ranked.groupBy("group", "of").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    starts = []
    for row in sizes:
        size, longer = divmod(row["n"], tiles)
        starts += [row["first"] + size * j + min(j, longer) for j in range(1, tiles) if size * j + min(j, longer) < row["n"]]
    rows = sorted(ranked.where(F.col("rank").isin(starts)).collect(), key=lambda row: row["rank"]) if starts else []

    key_type = df.schema[key].dataType
    tile_columns = {}
    for i, (column, measure) in enumerate(columns.items()):
        firsts = {}
        for row in rows:
            if row["of"] == i:
                firsts.setdefault(row["group"], []).append(F.struct(F.lit(row["value"]).cast("double"), F.lit(row["key"]).cast(key_type)))
        tile = F.lit(1)
        if firsts:
            lists = {g: F.array(*structs) for g, structs in firsts.items()}
            own = F.element_at(F.create_map(*[c for g, cuts in lists.items() for c in (F.lit(g), cuts)]), group) if by else lists[0]
            pair = F.struct(F.col(measure).cast("double"), F.col(key))
            tile = F.coalesce(F.size(F.filter(own, lambda cut: cut <= pair)), F.lit(0)) + 1
        tile_columns[column] = tile.cast("int")
    return df.withColumns(tile_columns)


def approximate_tiles(df: DataFrame, order: Sequence[OrderBy], tile_col: str, tiles: int = 5,
                      sample_rows: int = 200_000, seed: int = 5) -> DataFrame:
    """Adds ``tile_col`` from sampled cut points, with no sort or window.

    A row's tile is one plus the number of cut points at or below its key, so
    a larger key never gets a lower tile.  With a uniform sample of ``s`` rows
    the rank error of each cut point is about ``1 / sqrt(s)`` of ``n``.
    """
    keyed = df.withColumn(_KEY, _ascending_key(df, order))
    n = keyed.count()
    key_type = keyed.schema[_KEY].dataType
    cuts_raw = sample_cut_points(keyed, n, tiles, sample_rows, seed)
    cuts = [_literal(c, key_type) for c in cuts_raw]
    tile = (_bucket_expr(F.col(_KEY), cuts) + 1).cast("int") if cuts else F.lit(1)
    return keyed.withColumn(tile_col, tile).drop(_KEY)
