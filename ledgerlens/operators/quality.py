"""Data-quality audits: row counts, NULL profiles, duplicate keys, ranges, orphans.

Every check is an aggregate expression, so several checks over one table can
share a single scan (``audit_report``).  NULL means SQL NULL only: empty
text, white space, 'n/a', NaN text and empty lists count as present.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import HotKeys, hashed, salted_join


def null_count(c: str) -> Column:
    """Rows where ``c`` is SQL NULL; 0 (not NULL) on an empty table."""
    return F.count_if(F.col(c).isNull()).cast("bigint")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_count: one row per labelled table, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(label).alias("table_name"), "row_count")
             for label, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_profile(df: DataFrame, columns: Sequence[str] | Mapping[str, str] | None = None) -> DataFrame:
    """One row of ``null_<name>`` counts.

    ``columns`` maps output names to input columns (a sequence uses the
    column names themselves); by default every column of ``df``.
    """
    if columns is None:
        columns = df.columns
    if not isinstance(columns, Mapping):
        columns = {c: c for c in columns}
    return df.agg(*[null_count(src).alias(f"null_{name}") for name, src in columns.items()])


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values held by more than one row, with their row count ``cnt``.

    Keys compare as exact values; all NULL keys form one group.  Partial
    aggregation collapses a hot key on the map side before the shuffle.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def range_profile(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One row of named aggregate expressions (typically min and max)."""
    return df.agg(*[e.alias(name) for name, e in exprs.items()])


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str,
            hot: HotKeys = HotKeys()) -> DataFrame:
    """Child rows whose ``fk`` equals no parent ``pk``, with child multiplicity.

    NULL foreign keys are orphans.  Parent duplicates do not multiply rows
    (anti join against distinct parent keys).  ``hot`` names
    foreign keys to salt; by default only NULL ones are spread.
    """
    # Distinct parent keys: copies of a parent id collapse on the map side.
    keys = parent.select(F.col(pk).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return salted_join(child, hashed(keys), fk, "__parent_key", "left_anti", hot)


def audit_rows(table_name: str, df: DataFrame, *, null_columns: Sequence[str] = (),
               duplicate_key: str | None = None,
               orphan_of: tuple[DataFrame, str, str] | None = None) -> DataFrame:
    """Long audit rows (table_name, check, column_name, value) for one table.

    Row count and NULL counts share one aggregate over a single scan.  The
    duplicate and orphan checks only need counts, so they share a second
    scan: rows are counted per duplicate key and per foreign key in one
    grouping-sets aggregate (a hot key collapses on the map side), and the
    per-key counts, not the rows, are anti-joined with the distinct parent
    keys.  NULL keys form one group each: several NULL ids are one duplicate
    group, and NULL foreign keys are orphans.
    """
    counts = [F.count(F.lit(1)).alias("row_count")] + [
        null_count(c).alias(f"n{i}") for i, c in enumerate(null_columns)]
    base = df.agg(*counts)
    pairs = [F.struct(F.lit("row_count").alias("check"), F.lit(None).cast("string").alias("column_name"),
                      F.col("row_count").alias("value"))]
    pairs += [F.struct(F.lit("null_count").alias("check"), F.lit(c).alias("column_name"),
                       F.col(f"n{i}").alias("value")) for i, c in enumerate(null_columns)]
    out = base.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")
    keys = [k for k in (duplicate_key, orphan_of[1] if orphan_of else None) if k is not None]
    if keys:
        per_key = (df.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
                   .groupingSets([[f"__k{i}"] for i in range(len(keys))], *[f"__k{i}" for i in range(len(keys))])
                   .agg(F.grouping_id().alias("__set"), F.count(F.lit(1)).alias("cnt")))
        full = (1 << len(keys)) - 1

        def key_set(i: int) -> DataFrame:
            # grouping_id has a 0 bit for the grouped key (leftmost key = highest bit).
            gid = full & ~(1 << (len(keys) - 1 - i))
            return per_key.where(F.col("__set") == gid).select(F.col(f"__k{i}").alias("k"), "cnt")

        if duplicate_key is not None:
            dup = (key_set(0).where(F.col("cnt") > 1)
                   .agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("value"))
                   .select(F.lit("duplicate_ids").alias("check"), F.lit(duplicate_key).alias("column_name"), "value"))
            out = out.unionByName(dup)
        if orphan_of is not None:
            parent, fk, pk = orphan_of
            parent_keys = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
            unmatched = key_set(len(keys) - 1).join(parent_keys, F.col("k") == F.col("__pk"), "left_anti")
            orph = (unmatched.agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("value"))
                    .select(F.lit("orphans").alias("check"), F.lit(fk).alias("column_name"), "value"))
            out = out.unionByName(orph)
    return out.select(F.lit(table_name).alias("table_name"), "check", "column_name",
                      F.col("value").cast("bigint").alias("value"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
