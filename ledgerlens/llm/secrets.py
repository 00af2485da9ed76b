"""Secret scans with multipart credential linking.

Three kinds of match are secrets by themselves: assignments to names such as
``token``, cloud access identifiers, and long hexadecimal runs.  Endpoints,
logins and opaque keys are weak evidence alone: urls, addresses and long
random-looking words are common in honest text.  They are reported only where
the parts that complete a credential stand in the same scope, a stretch of
``SCOPE`` characters: an endpoint or login needs a secret nearby, and an
opaque key needs an endpoint or login.  What looks like a key inside an
endpoint is a part of its path, not a second part of a credential.

Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import written

SCOPE = 200


@dataclass(frozen=True)
class Kind:
    """What to search for; a match must also fit ``accept`` if that is given."""

    name: str
    pattern: str
    accept: str | None = None


BASE_KINDS = (
    Kind("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
         r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8,}$"""),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
)
WEAK_KINDS = (
    Kind("endpoint", r"(?:https?|s3|ftps?|jdbc:[a-z]+|mongodb|redis)://[^\s\"'<>]+|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b(?::[0-9]+)?"),
    Kind("login", r"""\b(?i:user|username|user_id|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]+"""),
    Kind("key", r"\b[A-Za-z0-9+/]{40,}(?![A-Za-z0-9+/])", r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"),
)
KINDS = BASE_KINDS + WEAK_KINDS
# What a weak part must meet in its scope.
COMPLETED_BY = {"endpoint": ("assign", "access", "hex", "key"), "login": ("assign", "access", "hex", "key"),
                "key": ("endpoint", "login", "access")}


def _matches(text: Column, order: int, kind: Kind) -> Column:
    """All matches of one kind as (order, gap before it, length, accepted), in text order."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.char_length)
    accepted = (lambda m: m.rlike(kind.accept)) if kind.accept else (lambda m: F.lit(True))
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("nth"), F.element_at(gaps, i + 1).alias("gap"),
        F.char_length(m).alias("length"), accepted(m).alias("accepted")))
    return F.when(text.rlike(kind.pattern), rows)


def _parts(found: DataFrame) -> DataFrame:
    """Accepted matches as rows: ``row``, ``kind`` (number), ``start`` and ``end``."""
    in_text = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return (found.select("row", F.inline("matches"))
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_text))
            .where("accepted").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _without_paths(parts: DataFrame) -> DataFrame:
    """The parts without keys that begin inside an endpoint."""
    names = [kind.name for kind in KINDS]
    endpoint_end = F.max(F.when(F.col("kind") == names.index("endpoint"), F.col("end"))).over(
        Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    inside = (F.col("kind") == names.index("key")) & (F.col("start") < endpoint_end)
    return parts.withColumn("inside", F.coalesce(inside, F.lit(False))).where("not inside").drop("inside")


def _completed(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have what completes them within ``scope`` characters.

    An interval join: parts meet by text and stretch of ``scope`` characters.  A part lies in every
    stretch it covers, and a weak part looks into those beside them as well.  It is a semi-join, so a text full
    of parts makes no pairs.
    """
    names = [kind.name for kind in KINDS]
    needs = F.create_map(*[x for weak, others in COMPLETED_BY.items()
                           for x in (F.lit(names.index(weak)), F.array(*[F.lit(names.index(o)) for o in others]))])
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    weak = (parts.where(F.col("kind") >= len(BASE_KINDS)).withColumn("needs", needs[F.col("kind")])
            .withColumn("stretch", F.explode(F.sequence(first - 1, last + 1))))
    others = parts.select(F.col("row").alias("o_row"), F.col("kind").alias("o_kind"), F.col("start").alias("o_start"),
                          F.col("end").alias("o_end"), F.explode(F.sequence(first, last)).alias("o_stretch"))
    gap = F.greatest("start", "o_start") - F.least("end", "o_end")
    near = ((F.col("row") == F.col("o_row")) & (F.col("stretch") == F.col("o_stretch"))
            & F.array_contains("needs", F.col("o_kind")) & (gap <= scope))
    return weak.join(others, near, "left_semi").select(*parts.columns).distinct()


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, key: str, text: str, scope: int = SCOPE) -> DataFrame:
    """One row per document: ``key``, ``spans`` and ``base_spans``.

    Both are arrays of (``start``, ``kind``, ``end``) by start and then kind (its number in
    ``KINDS``); ``base_spans`` leaves the weak kinds out.  Missing and empty texts have none,
    and repeated rows are judged one by one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    matches = F.flatten(F.array_compact(F.array(*[_matches(body, order, kind) for order, kind in enumerate(KINDS)])))
    found = written(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), matches.alias("matches")))
    parts = written(_without_paths(_parts(found)))
    reported = parts.where(F.col("kind") < len(BASE_KINDS)).unionByName(_completed(parts, scope))
    spans = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (found.select("row", "key").join(spans, "row", "left")
            .withColumn("spans", F.coalesce("spans", none)).drop("row")
            .withColumn("base_spans", F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS)))
            .withColumnRenamed("key", key))


def _of_kind(order: int) -> Column:
    return F.size(F.filter("base_spans", lambda s: s["kind"] == order)).cast("long")


def span_digests(scanned: DataFrame) -> DataFrame:
    """The scan in short: matches per base kind, the digest of the base spans, and all spans as text."""
    counts = [_of_kind(order).alias(f"n_{kind.name}") for order, kind in enumerate(BASE_KINDS)]
    return scanned.select(*[c for c in scanned.columns if c not in ("spans", "base_spans")], *counts,
                          F.sha2(_joined(F.col("base_spans")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
