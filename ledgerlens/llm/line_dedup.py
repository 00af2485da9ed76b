"""Line dedup: an exact set-similarity join of all lines.

A line is the set of its word shingles (a short line is one shingle), and a
line goes when an earlier one is similar: Jaccard similarity 0.8 or more.
Similar sets must share a token among the first few of each once tokens stand
in one order for all lines.  Rare tokens come first, so few lines meet:

1. Token frequencies are estimated for all text in a table of fixed size, where
   tokens share places.  They only give the order, so estimates are enough.
2. Prefix tokens are dealt into buckets as packed numbers, and only those of
   several lines become rows.  Lines meet in them.  Where two different sets
   meet, length, position and parity filters discard pairs that cannot be similar.
3. Every line is compared with the earliest line of each meeting first, which
   settles families of near copies in one comparison each.  Only lines that
   are not settled are compared with the rest of their meetings.

Token lists are not stored; they are read again for the lines to compare.
Tokens and sets are told apart by 52- and 64-bit hashes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written

from ._common import broadcast_if_small

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
# Similarity of 0.8 as a fraction, so that bounds are whole numbers.
SIMILAR, OUT_OF = 4, 5
# Places of the frequency table, and the parts in which it is added up.
SLOTS, BLOCKS = 1 << 20, 64
TEXT_BYTES_AT_ONCE = 4 << 20
# Prefix tokens that one task sorts at once (20 bytes each).
TOKENS_AT_ONCE = 2_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _word_hashes(words: pa.StringArray) -> np.ndarray:
    """64-bit hashes of all words at once, eight bytes of each at a time."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    text = np.frombuffer(words.buffers()[2], np.uint8)
    text = np.append(text, np.zeros(8, np.uint8))
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    start, left = ends[:-1], np.diff(ends)
    hashes, rest = left.astype(np.uint64), np.arange(len(words))
    while len(rest):
        unused = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        hashes[rest] = _mix(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) + (eights[start] << unused))
        more = left > 8
        start, left, rest = start[more] + 8, left[more] - 8, rest[more]
    return hashes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size (one row at least)."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + TEXT_BYTES_AT_ONCE, "right")))
            yield batch.slice(at, end - at)
            at = end


def _line_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words: the row and number of each, and its tokens as (line, token), repeats included."""
    split = pc.split_pattern(texts, "\n")
    in_text = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(in_text)), in_text)
    number = np.arange(len(row)) - np.repeat(np.cumsum(in_text) - in_text, in_text)
    lines = pc.ascii_lower(pc.ascii_trim_whitespace(split.flatten()))
    filled = pc.not_equal(lines, "")
    row, number = row[filled.to_numpy(zero_copy_only=False)], number[filled.to_numpy(zero_copy_only=False)]
    words = pc.ascii_split_whitespace(lines.filter(filled))
    n = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = _word_hashes(words.flatten())

    ends = np.cumsum(n)
    starts, short = ends - n, n < SHINGLE
    factors = _mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(factors):
        sums[:len(hashes) - i] += hashes[i:] * factor
    # A short line is one shingle of the words it has.
    sums[starts[short]] = 0
    for i, factor in enumerate(factors[:-1]):
        has_word = short & (n > i)
        sums[starts[has_word]] += hashes[starts[has_word] + i] * factor

    line = np.repeat(np.arange(len(n)), n)
    starts_shingle = np.arange(len(hashes)) <= np.maximum(ends - SHINGLE, starts)[line]
    return row, number, line[starts_shingle], _mix(sums[starts_shingle]) >> np.uint64(2)


def _ordered(line: np.ndarray, tokens: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of each line, rare ones first; the upper bits of each token become its rank."""
    tokens = ranks[tokens % SLOTS].astype(np.uint64) << np.uint64(52) | tokens >> np.uint64(10)
    # Sorting by one number is much faster; the full order is needed only if two tokens of a line share its leading bits.
    leading = line.astype(np.uint64) << np.uint64(40) | tokens >> np.uint64(23)
    order = np.argsort(leading)
    same = leading[order[1:]] == leading[order[:-1]]
    if (same & (tokens[order[1:]] != tokens[order[:-1]])).any() or (len(line) and line[-1] >> 24):
        order = np.lexsort((tokens, line))
    line, tokens = line[order], tokens[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (tokens[1:] != tokens[:-1])
    return line[new], tokens[new].view(np.int64)


def _token_ranks(docs: DataFrame) -> np.ndarray:
    """How frequent tokens are, by place in the table: from 0 to 1023 on a logarithmic scale."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for piece in _pieces(batches):
            counts += np.bincount((_line_tokens(piece.column("text"))[3] % SLOTS).astype(np.int64), minlength=SLOTS)
        blocks = [part.astype(np.int32).tobytes() for part in np.split(counts, BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks)], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.int32).astype(np.int64) for part in table["counts"])
        return pa.table({"block": table["block"][:1], "counts": [np.minimum(total, 2 ** 31 - 1).astype(np.int32).tobytes()]})

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).orderBy("block").collect()
    counts = np.frombuffer(b"".join(row["counts"] for row in rows), np.int32) if rows else np.zeros(SLOTS, np.int32)
    return (np.log2(counts + 1.0) * 32).astype(np.uint16)


def _tokenised(docs: DataFrame, ranks: np.ndarray, whole: bool) -> DataFrame:
    """One row per line with words: ``at``, ``set_id``, ``size``, ``parity`` and ``tokens``.

    ``at`` is the line's place in the collection: the document's key, the digest of its text, and the number of the line.
    ``parity`` tells for each of 128 groups of tokens whether the line has an odd number of them.
    ``tokens`` holds the prefix only, unless ``whole`` is set; then only lines in the column ``wanted`` come out.
    """
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            row, number, line, tokens = _line_tokens(piece.column("text"))
            if not len(row):
                continue
            if whole:
                lists = piece.column("wanted")
                wanted = np.repeat(np.arange(len(piece)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                chosen = np.isin(row << 32 | number, wanted << 32 | lists.flatten().to_numpy(zero_copy_only=False))
                line, tokens = line[chosen[line]], tokens[chosen[line]]
                line, row, number = (np.cumsum(chosen) - 1)[line], row[chosen], number[chosen]
                if not len(row):
                    continue
            line, tokens = _ordered(line, tokens, ranks)
            size = np.bincount(line, minlength=len(row))
            starts = np.cumsum(size) - size
            hashes = _mix(tokens.astype(np.uint64) + np.uint64(1))
            set_id = np.add.reduceat(hashes, starts).view(np.int64)
            bit, half = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(63)
            parity = [pa.array(np.bitwise_xor.reduceat(np.where(half == i, bit, np.uint64(0)), starts).view(np.int64)) for i in (0, 1)]
            kept = size if whole else size - -(-SIMILAR * size // OUT_OF) + 1
            tokens = tokens[np.arange(len(tokens)) - starts[line] < kept[line]]
            offsets = pa.array(np.append(0, np.cumsum(kept)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column("key").take(pa.array(row)), piece.column("digest").take(pa.array(row)), pa.array(number.astype(np.int32)),
                 pa.array(set_id), pa.array(size.astype(np.int32)), *parity, pa.ListArray.from_arrays(offsets, pa.array(tokens))],
                ["key", "digest", "line", "set_id", "size", "parity0", "parity1", "tokens"])

    lines = docs.mapInArrow(tokenise, "key long, digest long, line int, set_id long, size int, parity0 long, parity1 long, "
                                      "tokens array<long>")
    return lines.select(F.struct("key", "digest", "line").alias("at"), "set_id", "size", F.struct("parity0", "parity1").alias("parity"),
                        "tokens")


_ENTRY = np.dtype([("token", "<i8"), ("set_id", "<i8"), ("size", "<i4"), ("position", "<i4")])


def _shared_tokens(lines: DataFrame) -> DataFrame:
    """Prefix tokens of more than one set: ``token``, ``set_id``, ``size`` and ``position``, once for each set.

    Most prefix tokens occur in one line only.  They travel packed, in buckets that one task can sort.
    """
    buckets = int(lines.agg(F.sum(F.size("tokens"))).first()[0] or 0) // TOKENS_AT_ONCE + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies of a line in the same batch count once.
            sets, first = np.unique(batch.column("set_id").to_numpy(), return_index=True)
            batch = batch.take(pa.array(first))
            lists = batch.column("tokens")
            n = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            line = np.repeat(np.arange(len(n)), n)
            entries = np.empty(len(line), _ENTRY)
            entries["token"], entries["set_id"] = lists.flatten().to_numpy(zero_copy_only=False), sets[line]
            entries["size"], entries["position"] = batch.column("size").to_numpy()[line], np.arange(len(line)) - (np.cumsum(n) - n)[line]
            bucket = (_mix(entries["token"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            filled, starts = np.unique(bucket[order], return_index=True)
            parts = [part.tobytes() for part in np.split(entries[order], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(parts, pa.binary())], ["bucket", "entries"])

    def meet(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(part.as_py() for part in table["entries"]), _ENTRY)
        entries = entries[np.lexsort((entries["set_id"], entries["token"]))]
        same = entries["token"][1:] == entries["token"][:-1]
        new = np.append(True, ~same | (entries["set_id"][1:] != entries["set_id"][:-1]))
        entries = entries[new]
        same = entries["token"][1:] == entries["token"][:-1]
        shared = entries[np.append(same, False) | np.append(False, same)]
        return pa.table({name: np.ascontiguousarray(shared[name]) for name in _ENTRY.names})

    return (lines.select("set_id", "size", "tokens").mapInArrow(deal, "bucket long, entries binary").groupBy("bucket")
            .applyInArrow(meet, "token long, set_id long, size int, position int"))


def _may_be_similar(size: Column, other_size: Column, common: Column) -> Column:
    """Length filter, and whether ``common`` tokens would be enough for two sets of these sizes."""
    long_enough = OUT_OF * F.least(size, other_size) >= SIMILAR * F.greatest(size, other_size)
    return long_enough & ((SIMILAR + OUT_OF) * common >= SIMILAR * (size + other_size))


def _few_differ(size: Column, parity: Column, other_size: Column, other_parity: Column) -> Column:
    """Whether two sets can be similar: each group in which their parities differ stands for a token that only one of them has."""
    differing = sum(F.bit_count(parity[name].bitwiseXOR(other_parity[name])) for name in ("parity0", "parity1"))
    return (OUT_OF + SIMILAR) * differing <= (OUT_OF - SIMILAR) * (size + other_size)


def _common_from(size: Column, position: Column, other_size: Column, other_position: Column) -> Column:
    """Most tokens that two sets can share from these positions (from 0) on."""
    return F.least(size - position, other_size - other_position)


def _similar_pairs(pairs: DataFrame, tokens_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``pairs`` (``at``, ``earlier``) with a Jaccard similarity that is high enough."""
    lists = tokens_of(pairs.select("at").union(pairs.select("earlier")).distinct())
    both = (pairs.join(lists.toDF("at", "a"), "at").join(lists.toDF("earlier", "b"), "earlier")
            .withColumn("common", F.size(F.array_intersect("a", "b"))))
    return both.where(OUT_OF * F.col("common") >= SIMILAR * (F.size("a") + F.size("b") - F.col("common"))).select("at", "earlier")


def _identified(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))


def repeated_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines to remove, as ``key``, ``digest`` (XXH64 of the text) and ``lines`` (their sorted numbers from 0).

    A line is removed if an earlier one, by ``key`` and then by place in the text, is similar.
    Lines without words never match.  Keys must be integers; documents without one are left alone.  Documents that share a
    key are told apart by their texts and ordered by digest; a document that is there twice unchanged counts once.
    """
    docs = _identified(docs, key, text).where("key is not null")
    ranks = _token_ranks(docs)
    lines = written(_tokenised(docs, ranks, whole=False))

    def tokens_of(wanted: DataFrame) -> DataFrame:
        places = (wanted.groupBy(F.col("at.key").alias("of"), F.col("at.digest").alias("of_digest"))
                  .agg(F.sort_array(F.collect_set("at.line")).alias("wanted")))
        same = (F.col("key") == F.col("of")) & (F.col("digest") == F.col("of_digest"))
        texts = docs.join(broadcast_if_small(written(places)), same).select("key", "digest", "text", "wanted")
        # A document that is there twice gives each list twice.
        return written(_tokenised(texts, ranks, whole=True).select("at", "tokens").dropDuplicates(["at"]))

    firsts = written(lines.groupBy("set_id").agg(F.min("at").alias("at"), F.first("parity").alias("parity")))
    entries = written(_shared_tokens(lines).join(firsts, "set_id"))
    meetings = entries.groupBy("token").agg(
        F.min("at").alias("earliest"), F.min_by("size", "at").alias("its_size"), F.min_by("position", "at").alias("its_position"),
        F.min_by("parity", "at").alias("its_parity"))
    met = written(entries.join(meetings, "token"))
    common = _common_from(F.col("size"), F.col("position"), F.col("its_size"), F.col("its_position"))
    with_earliest = (met.where(F.col("at") > F.col("earliest")).where(_may_be_similar(F.col("size"), F.col("its_size"), common))
                     .where(_few_differ(F.col("size"), F.col("parity"), F.col("its_size"), F.col("its_parity")))
                     .select("at", "earliest").distinct().toDF("at", "earlier"))
    settled = written(_similar_pairs(written(with_earliest), tokens_of).select("at").distinct())

    # Of the tokens that two sets share, the first passes this filter if they are similar; most later ones do not.
    others = met.select("token", F.col("at").alias("earlier"), F.col("size").alias("o_size"), F.col("position").alias("o_position"),
                        F.col("parity").alias("o_parity"))
    common = _common_from(F.col("size"), F.col("position"), F.col("o_size"), F.col("o_position"))
    rest = (met.join(settled, "at", "left_anti").join(others, "token").where(F.col("at") > F.col("earlier"))
            .where(_may_be_similar(F.col("size"), F.col("o_size"), common))
            .where(_few_differ(F.col("size"), F.col("parity"), F.col("o_size"), F.col("o_parity")))
            .select("at", "earlier").distinct())
    settled = settled.union(_similar_pairs(written(rest), tokens_of).select("at")).distinct()

    copies = lines.select("at", "set_id").join(firsts.select("set_id", F.col("at").alias("first")), "set_id").where("at <> first").select("at")
    return (copies.union(settled).groupBy(F.col("at.key").alias(key), F.col("at.digest").alias("digest"))
            .agg(F.sort_array(F.collect_set("at.line")).alias("lines")))


def remove_repeated_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents without repeated lines, and how many each lost as ``removed_lines``.

    All other columns are kept.  Missing texts stay missing; a text may end up empty.
    """
    repeated = broadcast_if_small(written(repeated_lines(docs, key, text).toDF("__key", "__digest", "__lines")))
    lines = F.split(F.col(text), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__lines")
    same = (F.col(key).cast("long") == F.col("__key")) & (F.xxhash64(text) == F.col("__digest"))
    return (docs.join(repeated, same, "left")
            .withColumn(text, F.when(F.col("__lines").isNull(), F.col(text))
                        .otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")))
            .withColumn("removed_lines", F.coalesce(F.size("__lines"), F.lit(0))).drop("__key", "__digest", "__lines"))
